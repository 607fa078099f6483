with later as (
    with raw_facts as (from merge_fact_loads), raw_filings as (from merge_filing_loads)
    select * from $freshness_flags
)
select
    cik, ticker, if(later.is_stale, 'became_stale', 'caught_up') as alert,
    earlier.latest_period as period_before, later.latest_period as period_after,
    later.latest_filed_period, later.is_sec_lag, later.has_metric_gap
from freshness_flags earlier full join later using (cik, ticker)
where ifnull(earlier.is_stale, false) != ifnull(later.is_stale, false)
