with anchored as (
    select *, (select max(period_end) from credit_ratios) as anchor from company_trends
)
select
    cik, anchor,
    anchor - latest_period as age_days,
    latest_period - window_start as span_days,
    age_days <= 280 as is_current,
    is_current and quarters_in_window >= 6 and span_days <= 800 as has_enough_history,
    if(has_enough_history, 'ranked', if(is_current, 'insufficient_history', 'not_current'))
        as rank_status
from anchored
