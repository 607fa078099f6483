select
    gap.quarter_id, gap.cik, gap.period_end,
    case
        when len(dates) < 4 then 'short_history'
        when dates[4] - dates[1] > 290 then 'broken_window'
        when ttm_ebitda is null then 'missing_ebitda'
        when ttm_ebitda <= 0 then 'nonpositive_ebitda'
        when gap.debt_method = 'rejected_under_3pct_of_assets' then 'debt_rejected'
        when gap.total_debt is null then 'missing_debt'
        when ttm_interest is null then 'missing_interest'
        else 'nonpositive_interest'
    end as cause,
    (select max(period_end)
        from usable_quarters where cik = gap.cik and period_end < gap.period_end)
        as last_usable_period
from credit_ratios gap
join trailing_years using (quarter_id)
where debt_to_ebitda is null or interest_coverage is null
