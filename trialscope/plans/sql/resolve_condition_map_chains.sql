with recursive
steps as (
    select condition_name_raw as name,
        count(distinct condition_name_normalized) as n_targets,
        min(condition_name_normalized) as target
    from condition_map
    group by condition_name_raw
),
walk(start_name, cur, hops, visited, status, final_name) as (
    select name, name, 0, [name], cast(null as varchar), cast(null as varchar)
    from (select distinct condition_name_raw as name from condition_map)
    union all
    select
        w.start_name,
        case when j.status is null then j.target else w.cur end,
        case when j.status is null or j.status = 'cycle' then w.hops + 1 else w.hops end,
        list_append(w.visited, j.target),
        j.status,
        case j.status when 'resolved' then w.cur when 'cycle' then j.target end
    from walk w
    join lateral (
        select
            s.target,
            case
                when s.name is null or (s.n_targets = 1 and s.target = w.cur) then 'resolved'
                when s.n_targets >= 2 then 'ambiguous'
                when list_contains(w.visited, s.target) then 'cycle'
            end as status
        from (select w.cur as cur) c
        left join steps s on s.name = c.cur
    ) j on true
    where w.status is null
)
select start_name as condition_name_raw, final_name, cast(hops as integer) as hops, status
from walk
where status is not null
