-- Each panel row with the dates and amounts of itself and its three predecessors, oldest first.
select
    *,
    list(period_end) over recent as dates,
    list(ebitda) over recent as ebitdas,
    list(interest_expense) over recent as interests
from quarterly_panel
window recent as (partition by cik order by period_end rows 3 preceding)
