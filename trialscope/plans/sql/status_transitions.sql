-- uses: pages
, old_status as (
    select nct_id, min(overall_status) as from_status
    from trial_extract
    group by nct_id
    having count(*) filter (where overall_status is null) = count(*)
        or (count(*) filter (where overall_status is null) = 0 and min(overall_status) = max(overall_status))
),
new_status as (
    select nct_id, overall_status as to_status
    from (
        select nct_id, overall_status,
            row_number() over (
                partition by nct_id
                order by last_update_date desc nulls last, fetched_at desc, page_number desc
            ) as r
        from landed_rows
    )
    where r = 1
)
select o.from_status, n.to_status, count(distinct o.nct_id) as n_trials
from old_status o join new_status n on n.nct_id = o.nct_id
where o.from_status is distinct from n.to_status
group by o.from_status, n.to_status
