with later as (with raw_facts as (from merge_fact_loads) select * from $credit_ratios)
select
    quarter_id, cik, period_end,
    case
        when earlier.ticker is null then 'inserted'
        when later.ticker is null then 'deleted'
        when list_bool_and(list_transform(
            [[earlier.total_debt, later.total_debt], [earlier.ttm_ebitda, later.ttm_ebitda],
                [earlier.ttm_interest, later.ttm_interest]],
            lambda pair: ifnull(abs(pair[1] - pair[2]) <= 0.005, list_count(pair) = 0)
        )) then 'unchanged'
        else 'updated'
    end as change_type,
    later.total_debt, later.ttm_ebitda, later.ttm_interest, later.debt_to_ebitda,
    later.interest_coverage
from credit_ratios earlier full join later using (quarter_id, cik, period_end)
