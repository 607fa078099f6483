with
    raw_companies as (from load_companies),
    raw_facts as (from load_facts),
    raw_filings as (from load_filings)
select
    cik, ticker, company_name, subsector, latest_period, latest_filed_period,
    latest_debt_to_ebitda, latest_interest_coverage, is_sec_lag, has_metric_gap, is_stale,
    drifting_toward_stress, rank_status, stress_score, stress_rank
from $sound_ranking
