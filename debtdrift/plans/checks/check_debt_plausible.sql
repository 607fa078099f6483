with newest as (select distinct on (cik) * from credit_ratios order by period_end desc)
select ticker, period_end, debt_method, total_debt, total_assets
from newest
where ifnull(total_debt > total_assets * 0.8::double, true)
