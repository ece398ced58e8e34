with versions as (
    select *, count(*) as copies from trial_extract where nct_id is not null group by all
)
select nct_id, cast(sum(copies) as bigint) as n_rows, count(*) as n_versions
from versions
group by nct_id
having sum(copies) >= 2
