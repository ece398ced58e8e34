select
    nullif(replace(replace(nct_id, chr(13), ''), chr(10), ' '), '') as nct_id,
    nullif(replace(replace(org_study_id, chr(13), ''), chr(10), ' '), '') as org_study_id,
    nullif(replace(replace(brief_title, chr(13), ''), chr(10), ' '), '') as brief_title,
    nullif(replace(replace(official_title, chr(13), ''), chr(10), ' '), '') as official_title,
    nullif(replace(replace(overall_status, chr(13), ''), chr(10), ' '), '') as overall_status,
    nullif(replace(replace(start_date, chr(13), ''), chr(10), ' '), '') as start_date,
    nullif(replace(replace(start_date_type, chr(13), ''), chr(10), ' '), '') as start_date_type,
    nullif(replace(replace(primary_completion_date, chr(13), ''), chr(10), ' '), '') as primary_completion_date,
    nullif(replace(replace(primary_completion_date_type, chr(13), ''), chr(10), ' '), '') as primary_completion_date_type,
    nullif(replace(replace(completion_date, chr(13), ''), chr(10), ' '), '') as completion_date,
    nullif(replace(replace(completion_date_type, chr(13), ''), chr(10), ' '), '') as completion_date_type,
    study_first_posted_date,
    nullif(replace(replace(study_type, chr(13), ''), chr(10), ' '), '') as study_type,
    nullif(replace(replace(phases, chr(13), ''), chr(10), ' '), '') as phases,
    nullif(replace(replace(primary_purpose, chr(13), ''), chr(10), ' '), '') as primary_purpose,
    enrollment_count,
    nullif(replace(replace(enrollment_type, chr(13), ''), chr(10), ' '), '') as enrollment_type,
    nullif(replace(replace(lead_sponsor_name, chr(13), ''), chr(10), ' '), '') as lead_sponsor_name,
    nullif(replace(replace(lead_sponsor_class, chr(13), ''), chr(10), ' '), '') as lead_sponsor_class,
    nullif(replace(replace(conditions, chr(13), ''), chr(10), ' '), '') as conditions,
    nullif(replace(replace(keywords, chr(13), ''), chr(10), ' '), '') as keywords,
    nullif(replace(replace(brief_summary, chr(13), ''), chr(10), ' '), '') as brief_summary,
    is_fda_regulated_drug,
    is_fda_regulated_device,
    locations_count,
    nullif(replace(replace(countries, chr(13), ''), chr(10), ' '), '') as countries,
    nullif(replace(replace(intervention_types, chr(13), ''), chr(10), ' '), '') as intervention_types,
    nullif(replace(replace(disposition_events, chr(13), ''), chr(10), ' '), '') as disposition_events
from trial_extract
