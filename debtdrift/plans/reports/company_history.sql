select
    ticker, period_end, row_number() over (partition by ticker order by period_end) as position,
    debt_to_ebitda, interest_coverage
from publish_snapshot semi join company_trends using (ticker)
where debt_to_ebitda is not null
