with dates as (
    select
        cik, period_end, total_assets, cash, flow.* exclude (cik, period_end), total_debt,
        debt_method,
        depreciation_amortization + impairment as added, ifnull(gain_on_sale, 0) as gain
    from selected_debt
    join balance_sheet_wide using (cik, period_end, total_assets)
    left join flow_measures flow using (cik, period_end)
),
worked as (
    select *, list_filter([
        {amount: operating_income + added, label: 'operating_income+da'},
        {amount: pretax_income + interest_expense + added - gain, label: 'pretax+interest+da'},
        {amount: net_income + income_tax + interest_expense + added - gain,
            label: 'net_income+tax+interest+da'},
        {amount: net_income + interest_expense + added - gain,
            label: 'net_income+interest+da (tax=0)'}
    ], lambda formula: formula.amount is not null)[1] as best
    from dates
)
select
    concat(cik, '|', period_end) as quarter_id, * exclude (added, gain, best),
    best.amount as ebitda, best.label as ebitda_method
from worked
