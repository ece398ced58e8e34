with freq as (
    select name as condition_name_raw, count(*) as n_tokens,
        regexp_replace(lower(name), '[^a-z0-9]', '', 'g') as fp
    from (
        select trim(tok) as name
        from (select unnest(string_split(conditions, '|')) as tok from trial_extract where conditions is not null and conditions <> '')
        where trim(tok) <> ''
    )
    group by name
),
groups as (
    select fp from freq where fp <> '' group by fp having count(*) >= 2
),
best as (
    select fp, condition_name_raw as condition_name_normalized
    from (
        select fp, condition_name_raw,
            row_number() over (partition by fp order by n_tokens desc, condition_name_raw) as r
        from freq where fp in (select fp from groups)
    )
    where r = 1
)
select f.condition_name_raw, b.condition_name_normalized, f.n_tokens
from freq f join best b on b.fp = f.fp
