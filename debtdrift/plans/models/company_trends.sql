with windows as (
    select cik, list_min(max(period_end, 8)) as window_start, max(period_end) as latest_period
    from usable_quarters
    group by cik
),
fits as (
    select
        cik, count(*) as quarters_in_window,
        nullif(regr_slope(debt_to_ebitda, age order by age), 'nan') as leverage_slope_per_yr,
        nullif(regr_slope(interest_coverage, age order by age), 'nan') as coverage_slope_per_yr
    from (
        select *, (period_end - make_date(2000, 1, 1)) / 365.25::double as age from usable_quarters
    )
    join windows using (cik)
    where period_end >= window_start
    group by cik
)
select
    fits.cik, newest.ticker, newest.company_name, newest.subsector,
    quarters_in_window, latest_period, window_start, leverage_slope_per_yr, coverage_slope_per_yr,
    newest.debt_to_ebitda as latest_debt_to_ebitda, oldest.debt_to_ebitda as first_debt_to_ebitda,
    newest.interest_coverage as latest_interest_coverage,
    oldest.interest_coverage as first_interest_coverage,
    newest.ebitda_method as latest_ebitda_method,
    ifnull(least(leverage_slope_per_yr, -coverage_slope_per_yr) > 0, false)
        as drifting_toward_stress
from fits
join windows using (cik)
join usable_quarters newest on newest.cik = fits.cik and newest.period_end = latest_period
join usable_quarters oldest on oldest.cik = fits.cik and oldest.period_end = window_start
