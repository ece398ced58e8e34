-- uses: pages
select
    nct_id,
    org_study_id,
    brief_title,
    official_title,
    overall_status,
    start_date,
    start_date_type,
    primary_completion_date,
    primary_completion_date_type,
    completion_date,
    completion_date_type,
    study_first_posted_date,
    study_type,
    phases,
    primary_purpose,
    enrollment_count,
    enrollment_type,
    lead_sponsor_name,
    lead_sponsor_class,
    conditions,
    keywords,
    brief_summary,
    is_fda_regulated_drug,
    is_fda_regulated_device,
    locations_count,
    countries,
    intervention_types,
    disposition_events
from landed_rows
