with limits as (
    select
        trend.*, ifnull(max_leverage, 8) as max_leverage, ifnull(min_coverage, 2.5) as min_coverage
    from company_trends trend
    left join covenant_bounds own on own.cik = trend.cik and own.period_end = latest_period
),
bounds as (
    select cik, ticker, latest_period, max_leverage, min_coverage, bound.*
    from limits, lateral (values
        ('leverage', 1 - latest_debt_to_ebitda / max_leverage,
            max_leverage - latest_debt_to_ebitda, leverage_slope_per_yr),
        ('coverage', 1 - min_coverage / latest_interest_coverage,
            latest_interest_coverage - min_coverage, -coverage_slope_per_yr)
    ) bound (ratio, cushion, gap, speed)
)
select
    cik, ticker, latest_period, max_leverage, min_coverage,
    first(ratio order by cushion, ratio desc) as binding_ratio,
    min(cushion) as ebitda_cushion,
    min(case when cushion <= 0 then 0 when speed > 0 then gap / speed end) as years_to_breach
from bounds
group by all
