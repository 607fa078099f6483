with unadjusted_facts as (
    select fact.* replace (if(measure_name in ('impairment', 'gain_on_sale'), 0, val) as val)
    from raw_facts fact left join concept_rules using (concept)
),
plain as (with raw_facts as (from unadjusted_facts) select * from $credit_ratios)
select
    quarter_id, cik, period_end, usual.ttm_ebitda, plain.ttm_ebitda as plain_ttm_ebitda,
    usual.debt_to_ebitda, plain.debt_to_ebitda as plain_debt_to_ebitda
from credit_ratios usual join plain using (quarter_id, cik, period_end)
where abs(usual.ttm_ebitda - plain.ttm_ebitda) > 0.005
