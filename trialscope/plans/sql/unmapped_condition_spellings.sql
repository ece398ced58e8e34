with tokens as (
    select nct_id, trim(tok) as name
    from (select nct_id, unnest(string_split(conditions, '|')) as tok from trial_extract where conditions is not null and conditions <> '')
    where trim(tok) <> ''
)
select name as condition_name_raw, count(*) as n_tokens, count(distinct nct_id) as n_trials
from tokens
where name not in (select condition_name_raw from condition_map)
group by name
