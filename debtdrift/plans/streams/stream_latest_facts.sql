with seen as (
    select fact_id, min(filed) as first_filed, count(*) as versions,
        count(distinct val) > 1 as was_restated
    from fact_versions
    group by fact_id
)
select fact_id, cik, val, accn, filed, first_filed, versions, was_restated
from stage_facts join seen using (fact_id)
