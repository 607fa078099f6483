select count(*) as stale, count(*) filter (is_sec_lag) as sec_lag,
    count(*) filter (has_metric_gap) as metric_gap
from freshness_flags
where is_stale
