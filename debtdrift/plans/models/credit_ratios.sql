with listings as (select distinct on (cik) * from stage_companies order by ticker)
select
    quarter_id, cik, ticker, company_name, subsector, period_end, total_assets, cash,
    total_debt, debt_method, ebitda, ebitda_method, interest_expense,
    if(dates[4] - dates[1] <= 290 and list_count(ebitdas) = 4, list_sum(ebitdas), null)
        as ttm_ebitda,
    if(dates[4] - dates[1] <= 290 and list_count(interests) = 4, list_sum(interests), null)
        as ttm_interest,
    total_debt / if(ttm_ebitda > 0, ttm_ebitda, null) as debt_to_ebitda,
    ttm_ebitda / if(ttm_interest > 0, ttm_interest, null) as interest_coverage
from trailing_years join listings using (cik)
