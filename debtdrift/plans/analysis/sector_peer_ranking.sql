with sums as (
    select
        own.cik, own.subsector, count(*) as peers,
        count(*) filter (peer.leverage_slope_per_yr < own.leverage_slope_per_yr)
            / greatest(count(*) - 1, 1)
        + count(*) filter (peer.coverage_slope_per_yr > own.coverage_slope_per_yr)
            / greatest(count(*) - 1, 1) as stress
    from ranked_companies own join ranked_companies peer using (subsector)
    group by own.cik, own.subsector
)
select
    cik, own.subsector, peers,
    floor(10 * (100 * stress / 2) + 0.5) / 10 as sector_score,
    1 + (select count(*) from sums where subsector = own.subsector and stress > own.stress)
        as sector_rank,
    stress_score, stress_rank
from sums own join stress_ranking using (cik)
