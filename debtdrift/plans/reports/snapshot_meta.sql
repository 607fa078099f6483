select
    timestamptz '2026-12-05 06:00:00+00' as exported_at, '05 Dec 2026' as exported,
    max(latest_period) as latest_period, count(*) as ranking_rows,
    (select count(*) from publish_snapshot) as metric_rows
from stress_ranking
