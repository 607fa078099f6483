-- The ranking from what was filed by the day in the one-row table cut_off.
with known_facts as (
    select * exclude (start_day, end_day, filed_day)
    from dated_facts where filed_day <= (from cut_off)
),
known_filings as (
    select * exclude (filing_day, report_day) from dated_filings where filing_day <= (from cut_off)
)
select
    (from cut_off) as as_of, cik, latest_period, latest_debt_to_ebitda, latest_interest_coverage,
    is_stale, drifting_toward_stress, rank_status, stress_score, stress_rank
from (with raw_facts as (from known_facts), raw_filings as (from known_filings) select *
    from $stress_ranking)
