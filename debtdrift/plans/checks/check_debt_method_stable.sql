with recent as (
    select ticker, list_sort(list_distinct(max_by(debt_method, period_end, 8))) as used
    from credit_ratios
    where debt_to_ebitda is not null
    group by ticker
)
select ticker, len(used) as n_methods, array_to_string(used, ', ') as methods
from recent where len(used) > 1
