with ev as (
    select nct_id, unnest(from_json(disposition_events,
        '[{"disposition_type_code": "VARCHAR", "disposition_description": "VARCHAR", "disposition_date": "VARCHAR"}]')) as e
    from trial_extract
)
select e.disposition_type_code as disposition_type_code,
    count(*) as n_events,
    count(distinct nct_id) as n_trials,
    count(*) filter (where e.disposition_date = '') as n_undated
from ev
group by e.disposition_type_code
