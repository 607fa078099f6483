with first_versions as (
    select distinct on (fact_id) fact_key from fact_versions order by filed, accn, fact_key
),
first_facts as (select * from raw_facts semi join first_versions using (fact_key)),
original as (with raw_facts as (from first_facts) select * from $quarter_risk_levels)
select
    cik, period_end,
    original.debt_to_ebitda as original_debt_to_ebitda,
    original.interest_coverage as original_interest_coverage,
    original.level as original_risk_level,
    today.debt_to_ebitda, today.interest_coverage, today.level as risk_level
from quarter_risk_levels today join original using (cik, period_end)
where original.level != today.level
