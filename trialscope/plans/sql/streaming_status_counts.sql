-- uses: pages
select overall_status, count(*) as n_studies
from landed_rows
group by overall_status
