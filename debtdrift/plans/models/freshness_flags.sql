with periods as (
    select
        cik, ticker, latest_period,
        (select max(report_date) from stage_filings own
         where own.cik = trend.cik and form in ('10-K', '10-Q')) as latest_filed_period,
        (select max(period_end) from quarterly_panel own where own.cik = trend.cik)
            as latest_facts_period
    from company_trends trend
)
select
    *,
    (latest_facts_period < latest_filed_period) is true as is_sec_lag,
    (latest_period < latest_facts_period) is true as has_metric_gap,
    (latest_period < latest_filed_period) is true as is_stale,
    latest_filed_period - latest_period as days_behind_filings
from periods
