with tests as (
    select cik, period_end, test.*
    from credit_ratios join covenant_bounds using (cik, period_end), lateral (values
        ('leverage', debt_to_ebitda, max_leverage, debt_to_ebitda >= max_leverage),
        ('coverage', interest_coverage, min_coverage, interest_coverage < min_coverage)
    ) test (covenant, ratio, bound, is_breach)
),
-- The breaches of one spell are those that the same passed test follows.
spells as (
    select
        failed.cik, failed.covenant,
        min(failed.period_end) as first_period, max(failed.period_end) as last_period,
        count(*) as quarters,
        max(failed.ratio) as highest, min(failed.ratio) as lowest,
        arg_max(failed.bound, failed.period_end) as last_bound,
        passed.period_end as cured_period, passed.ratio as cured_ratio
    from (select * from tests where is_breach) failed
    asof left join (select * from tests where not is_breach) passed
        on passed.cik = failed.cik and passed.covenant = failed.covenant
        and failed.period_end < passed.period_end
    group by all
),
lead_ups as (
    select
        cik, covenant, first_period, debt_to_ebitda, interest_coverage,
        (period_end - make_date(2000, 1, 1)) / 365.25::double as age
    from spells join usable_quarters using (cik)
    where period_end < first_period
    qualify row_number() over (partition by cik, covenant, first_period order by age desc) <= 8
),
warnings as (
    select
        cik, covenant, first_period,
        regr_slope(debt_to_ebitda, age order by age) > 0
            and regr_slope(interest_coverage, age order by age) < 0 as drifts
    from lead_ups
    group by all
)
select
    cik, covenant, first_period, last_period, quarters,
    if(covenant = 'leverage', highest, lowest) as worst_ratio, cured_period,
    case
        when cured_period is null then 'open'
        when (cured_ratio >= last_bound) = (covenant = 'leverage') then 'relaxed'
        else 'recovered'
    end as outcome,
    ifnull(drifts, false) as was_drifting
from spells left join warnings using (cik, covenant, first_period)
