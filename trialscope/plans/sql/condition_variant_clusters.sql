with recursive
spellings as (
    select distinct trim(tok) as id
    from (
        select unnest(string_split(conditions, '|')) as tok
        from trial_extract
        where conditions is not null and conditions <> ''
    )
    where trim(tok) <> ''
),
names as (
    select id from spellings
    union
    select condition_name_raw from condition_map
    union
    select condition_name_normalized from condition_map
),
links as (
    select condition_name_raw as src, condition_name_normalized as dst from condition_map
    union
    select condition_name_normalized, condition_name_raw from condition_map
    union
    select id, chr(0) || 'fp:' || regexp_replace(lower(id), '[^a-z0-9]', '', 'g') from names
    where regexp_replace(lower(id), '[^a-z0-9]', '', 'g') <> ''
    union
    select chr(0) || 'fp:' || regexp_replace(lower(id), '[^a-z0-9]', '', 'g'), id from names
    where regexp_replace(lower(id), '[^a-z0-9]', '', 'g') <> ''
),
reach(a, b) as (
    select id, id from names
    union
    select r.a, l.dst from reach r join links l on l.src = r.b
)
select a as name, min(b) as cluster, count(distinct b) as cluster_size
from reach
where b in (select id from names)
group by a
