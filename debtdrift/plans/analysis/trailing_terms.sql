-- The flows that are added or subtracted in each trailing EBITDA and trailing interest.
with winners as (
    select distinct on (cik, concept, period_end) *
    from quarter_candidates
    order by dist, period_start desc, quarter_start desc
),
uses as (
    select cik, period_end, term.*
    from quarterly_panel, lateral (values
        ('ttm_interest', 'interest_expense', interest_expense, 1, true),
        ('ttm_ebitda', 'depreciation_amortization', depreciation_amortization, 1, true),
        ('ttm_ebitda', 'impairment', impairment, 1, true),
        ('ttm_ebitda', 'operating_income', operating_income, 1, ebitda_method like 'operating%'),
        ('ttm_ebitda', 'pretax_income', pretax_income, 1, ebitda_method like 'pretax%'),
        ('ttm_ebitda', 'net_income', net_income, 1, ebitda_method like 'net%'),
        ('ttm_ebitda', 'income_tax', income_tax, 1, ebitda_method like '%+tax+%'),
        ('ttm_ebitda', 'interest_expense', interest_expense, 1, ebitda_method like '%interest%'),
        ('ttm_ebitda', 'gain_on_sale', gain_on_sale, -1, ebitda_method like '%interest%')
    ) term (figure, measure_name, val, direction, is_used)
    where is_used
),
chosen as (
    select distinct on (cik, period_end, figure, measure_name) *
    from winners
    join concept_rules using (concept)
    join uses using (cik, period_end, measure_name, val)
    order by tag_order
),
years as (
    select quarter_id, year.cik, ttm_ebitda, ttm_interest, unnest(dates) as period_end
    from trailing_years year join credit_ratios using (quarter_id)
)
select
    quarter_id, figure, concat_ws('|', cik, concept, period_start, fact_end) as fact_id,
    direction * side as weight
from years join chosen using (cik, period_end),
    lateral (values (period_end, 1), (quarter_start - 1, -1)) part (fact_end, side)
where (side = 1 or derivation = 'ytd_diff')
    and if(figure = 'ttm_ebitda', ttm_ebitda, ttm_interest) is not null
