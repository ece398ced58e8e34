-- uses: pages
, files_per_run as (
    select run_id, count(*) as n_files, count(*) filter (where not valid) as n_broken, max(page_number) as max_page
    from page_files
    group by run_id
),
pages_per_run as (
    select run_id,
        count(distinct page_number) as n_pages,
        count(*) - count(distinct page_number) as n_relanded,
        max(case when json_valid(body) then try_cast(json_extract_string(body, '$.totalCount') as bigint) end) as total_count
    from page_files
    where valid
    group by run_id
),
covered as (
    select v.run_id, count(distinct v.page_number) as n_covered
    from page_files v join files_per_run f on f.run_id = v.run_id
    where v.valid and v.page_number between 1 and f.max_page
    group by v.run_id
),
studies_per_run as (
    select run_id, cast(sum(json_array_length(body, '$.studies')) as bigint) as n_studies
    from chosen_pages
    group by run_id
)
select
    f.run_id,
    f.n_files,
    f.n_broken,
    coalesce(p.n_pages, 0) as n_pages,
    coalesce(p.n_relanded, 0) as n_relanded,
    f.max_page,
    cast(greatest(f.max_page, 0) - coalesce(c.n_covered, 0) as bigint) as n_missing,
    coalesce(s.n_studies, 0) as n_studies,
    p.total_count
from files_per_run f
left join pages_per_run p on p.run_id = f.run_id
left join covered c on c.run_id = f.run_id
left join studies_per_run s on s.run_id = f.run_id
