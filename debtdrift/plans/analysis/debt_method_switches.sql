with accepted as (select * from selected_debt where total_debt is not null)
select
    own.cik, own.period_end, own.debt_method, own.total_debt,
    former.period_end as previous_period, former.debt_method as previous_method,
    former.total_debt as previous_debt, own.total_debt / former.total_debt as debt_factor
from accepted own
asof join accepted former on former.cik = own.cik and former.period_end < own.period_end
where own.debt_method != former.debt_method
