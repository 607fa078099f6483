with raw_facts as (from merge_fact_loads)
select
    cik, latest_period, latest_debt_to_ebitda, latest_interest_coverage,
    is_stale, drifting_toward_stress, rank_status, stress_score, stress_rank
from $stress_ranking
