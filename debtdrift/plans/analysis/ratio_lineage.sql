with weights as (
    select quarter_id, figure, fact_id, sum(weight)::bigint as weight
    from (select * from debt_terms union all select * from trailing_terms)
    group by all
)
select quarter_id, figure, fact_id, weight, cik, concept, val, accn, filed
from weights join stage_facts using (fact_id)
where weight != 0
