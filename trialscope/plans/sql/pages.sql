with
page_files as (
    select
        *,
        coalesce(
            http_status = 200
            and case when json_valid(body) then json_type(body) = 'OBJECT' and json_type(body, '$.studies') = 'ARRAY' end,
            false
        ) as valid
    from registry_pages
),
chosen_pages as (
    select * from (
        select *, row_number() over (partition by run_id, page_number order by fetched_at, file_id) as _landing
        from page_files where valid
    ) where _landing = 1
),
page_studies as (
    select file_id, run_id, page_number, fetched_at, unnest(from_json(json_extract(body, '$.studies'), '["JSON"]')) as s
    from chosen_pages
),
study_fields as (
    select
        file_id, run_id, page_number, fetched_at, s,
        json_extract(s, '$.protocolSection') as p
    from page_studies
),
landed_rows as (
    select
        nullif(replace(replace(json_extract_string(p, '$.identificationModule.nctId'), chr(13), ''), chr(10), ' '), '') as nct_id,
        nullif(replace(replace(json_extract_string(p, '$.identificationModule.orgStudyIdInfo.id'), chr(13), ''), chr(10), ' '), '') as org_study_id,
        nullif(replace(replace(json_extract_string(p, '$.identificationModule.briefTitle'), chr(13), ''), chr(10), ' '), '') as brief_title,
        nullif(replace(replace(json_extract_string(p, '$.identificationModule.officialTitle'), chr(13), ''), chr(10), ' '), '') as official_title,
        nullif(replace(replace(json_extract_string(p, '$.statusModule.overallStatus'), chr(13), ''), chr(10), ' '), '') as overall_status,
        nullif(replace(replace(json_extract_string(p, '$.statusModule.startDateStruct.date'), chr(13), ''), chr(10), ' '), '') as start_date,
        nullif(replace(replace(json_extract_string(p, '$.statusModule.startDateStruct.type'), chr(13), ''), chr(10), ' '), '') as start_date_type,
        nullif(replace(replace(json_extract_string(p, '$.statusModule.primaryCompletionDateStruct.date'), chr(13), ''), chr(10), ' '), '') as primary_completion_date,
        nullif(replace(replace(json_extract_string(p, '$.statusModule.primaryCompletionDateStruct.type'), chr(13), ''), chr(10), ' '), '') as primary_completion_date_type,
        nullif(replace(replace(json_extract_string(p, '$.statusModule.completionDateStruct.date'), chr(13), ''), chr(10), ' '), '') as completion_date,
        nullif(replace(replace(json_extract_string(p, '$.statusModule.completionDateStruct.type'), chr(13), ''), chr(10), ' '), '') as completion_date_type,
        case when regexp_full_match(json_extract_string(p, '$.statusModule.studyFirstPostDateStruct.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then try_cast(json_extract_string(p, '$.statusModule.studyFirstPostDateStruct.date') as date) end as study_first_posted_date,
        nullif(replace(replace(json_extract_string(p, '$.designModule.studyType'), chr(13), ''), chr(10), ' '), '') as study_type,
        nullif(replace(replace(array_to_string(from_json(json_extract(p, '$.designModule.phases'), '["VARCHAR"]'), '|'), chr(13), ''), chr(10), ' '), '') as phases,
        nullif(replace(replace(json_extract_string(p, '$.designModule.primaryPurpose'), chr(13), ''), chr(10), ' '), '') as primary_purpose,
        try_cast(json_extract_string(p, '$.designModule.enrollmentInfo.count') as bigint) as enrollment_count,
        nullif(replace(replace(json_extract_string(p, '$.designModule.enrollmentInfo.type'), chr(13), ''), chr(10), ' '), '') as enrollment_type,
        nullif(replace(replace(json_extract_string(p, '$.sponsorCollaboratorsModule.leadSponsor.name'), chr(13), ''), chr(10), ' '), '') as lead_sponsor_name,
        nullif(replace(replace(json_extract_string(p, '$.sponsorCollaboratorsModule.leadSponsor.class'), chr(13), ''), chr(10), ' '), '') as lead_sponsor_class,
        nullif(replace(replace(array_to_string(from_json(json_extract(p, '$.conditionsModule.conditions'), '["VARCHAR"]'), '|'), chr(13), ''), chr(10), ' '), '') as conditions,
        nullif(replace(replace(array_to_string(from_json(json_extract(p, '$.conditionsModule.keywords'), '["VARCHAR"]'), '|'), chr(13), ''), chr(10), ' '), '') as keywords,
        nullif(replace(replace(json_extract_string(p, '$.descriptionModule.briefSummary'), chr(13), ''), chr(10), ' '), '') as brief_summary,
        coalesce(lower(json_extract_string(p, '$.oversightModule.isFdaRegulatedDrug')) = 'true', false) as is_fda_regulated_drug,
        coalesce(lower(json_extract_string(p, '$.oversightModule.isFdaRegulatedDevice')) = 'true', false) as is_fda_regulated_device,
        cast(coalesce(json_array_length(p, '$.contactsLocationsModule.locations'), 0) as bigint) as locations_count,
        coalesce((
            select '[' || string_agg(to_json(c)::varchar, ', ' order by pos) || ']'
            from (
                select c, min(pos) as pos
                from (
                    select unnest(from_json(json_extract(p, '$.contactsLocationsModule.locations[*].country'), '["VARCHAR"]')) as c,
                        generate_subscripts(from_json(json_extract(p, '$.contactsLocationsModule.locations[*].country'), '["VARCHAR"]'), 1) as pos
                )
                where c is not null and c <> ''
                group by c
            )
        ), '[]') as countries,
        coalesce((
            select '[' || string_agg(to_json(t)::varchar, ', ' order by t) || ']'
            from (
                select distinct t
                from (select unnest(from_json(json_extract(p, '$.armsInterventionsModule.interventions[*].type'), '["VARCHAR"]')) as t)
                where t is not null and t <> ''
            )
        ), '[]') as intervention_types,
        coalesce((
            select '[' || string_agg(
                '{"disposition_type_code": ' || to_json(coalesce(json_extract_string(e, '$.dispositionTypeCode'), ''))::varchar
                || ', "disposition_description": ' || to_json(coalesce(json_extract_string(e, '$.dispositionDescription'), ''))::varchar
                || ', "disposition_date": ' || to_json(coalesce(json_extract_string(e, '$.dispositionDate'), ''))::varchar || '}',
                ', ' order by pos) || ']'
            from (
                select unnest(from_json(json_extract(p, '$.dispositionEventsModule.dispositionEvents'), '["JSON"]')) as e,
                    generate_subscripts(from_json(json_extract(p, '$.dispositionEventsModule.dispositionEvents'), '["JSON"]'), 1) as pos
            )
        ), '[]') as disposition_events,
        case when regexp_full_match(json_extract_string(p, '$.statusModule.lastUpdatePostDateStruct.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then try_cast(json_extract_string(p, '$.statusModule.lastUpdatePostDateStruct.date') as date) end as last_update_date,
        fetched_at,
        page_number
    from study_fields
)
