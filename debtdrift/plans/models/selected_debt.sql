with largest as (
    select distinct on (cik, period_end) *
    from debt_candidates
    where amount > 0
    order by amount desc, method_no
)
select
    cik, period_end, total_assets, amount as debt_raw,
    if(amount >= total_assets * 0.03::double, amount, null) as total_debt,
    if(total_debt is distinct from amount, 'rejected_under_3pct_of_assets', debt_method)
        as debt_method
from balance_sheet_wide left join largest using (cik, period_end)
where total_assets is not null
