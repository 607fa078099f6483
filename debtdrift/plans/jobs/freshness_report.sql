select
    cik, row_number() over (order by ticker) as position, ticker,
    latest_period, latest_facts_period, latest_filed_period, is_sec_lag, has_metric_gap
from freshness_flags
where is_stale
