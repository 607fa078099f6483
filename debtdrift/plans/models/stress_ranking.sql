-- Peers are counted one by one, which is slow but leaves no doubt about ties.
with peers as (
    select
        cik,
        greatest((select count(*) from ranked_companies) - 1, 1) as others,
        (select count(*)
            from ranked_companies where leverage_slope_per_yr < own.leverage_slope_per_yr)
            as slower,
        (select count(*)
            from ranked_companies where coverage_slope_per_yr > own.coverage_slope_per_yr) as firmer
    from ranked_companies own
),
sums as (select cik, slower / others + firmer / others as stress from peers),
places as (
    select
        cik,
        floor(10 * (100 * stress / 2) + 0.5) / 10 as stress_score,
        1 + (select count(*) from sums where stress > own.stress) as stress_rank
    from sums own
)
select
    trend.* exclude (drifting_toward_stress),
    flags.* exclude (cik, ticker, latest_period),
    is_current, has_enough_history, drifting_toward_stress, rank_status, stress_score, stress_rank
from company_trends trend
join freshness_flags flags using (cik)
join rank_eligibility using (cik)
left join places using (cik)
