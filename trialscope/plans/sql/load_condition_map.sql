select condition_name_raw, count(*) as n_rows, count(distinct condition_name_normalized) as n_targets
from condition_map
group by condition_name_raw
having count(*) >= 2
