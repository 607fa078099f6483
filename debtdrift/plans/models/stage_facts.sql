select distinct on (fact_id) * exclude (fact_key)
from fact_versions
order by fact_id, (filed, accn, fact_key) desc
