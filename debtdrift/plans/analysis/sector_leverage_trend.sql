with quarters as (
    select distinct on (cik, calendar_quarter) *,
        date_trunc('quarter', period_end)::date as calendar_quarter
    from usable_quarters
    order by period_end desc
)
select
    if(grouping(subsector) = 1, 'all', 'subsector') as scope,
    if(grouping(subsector) = 1, '*', subsector) as subsector,
    calendar_quarter,
    count(*) as companies,
    sum(total_debt) / sum(ttm_ebitda) as pooled_leverage,
    sum(ttm_ebitda) / sum(ttm_interest) as pooled_coverage,
    median(debt_to_ebitda) as median_leverage,
    median(interest_coverage) as median_coverage
from quarters
group by calendar_quarter, rollup (subsector)
