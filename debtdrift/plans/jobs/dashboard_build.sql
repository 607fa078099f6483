with shown as (
    select *, list_transform(
        [first_debt_to_ebitda, latest_debt_to_ebitda, first_interest_coverage,
            latest_interest_coverage],
        lambda exact: format('{:.1f}x', floor(10 * exact + 0.5) / 10)
    ) as texts
    from stress_ranking
)
select
    cik, ticker, named.company_name, sector, rank_status, stress_rank,
    ifnull(stress_rank, 999) as rank_sort,
    ifnull(stress_score, 0) as stress_score,
    if(has_enough_history, texts[1] || ' to ' || texts[2], null) as leverage_path,
    if(has_enough_history, texts[3] || ' to ' || texts[4], null) as coverage_path,
    latest_debt_to_ebitda - first_debt_to_ebitda as lev_change,
    latest_interest_coverage - first_interest_coverage as cov_change,
    trend, risk_level, data_status, ebitda_basis, latest_period, latest_filed_period
from shown
join display_labels named using (cik, ticker)
join status_labels using (cik)
