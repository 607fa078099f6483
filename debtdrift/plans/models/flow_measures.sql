with resolved as (
    select
        cik, period_end, measure_name,
        case measure_name
            when 'impairment' then if(count(val) = 3, max(val), greatest(max(val), 0))
            when 'gain_on_sale' then first(val order by abs(val) desc nulls last, val desc)
            else first(val order by val is null, tag_order)
        end as amount
    from quarterly_flows join concept_rules using (concept)
    group by cik, period_end, measure_name
),
statements as (
    select cik, period_end, map_from_entries(list((measure_name, amount))) as item
    from resolved
    group by all
)
select
    cik,
    period_end,
    item['revenues'] as revenues,
    item['operating_income'] as operating_income,
    item['pretax_income'] as pretax_income,
    item['net_income'] as net_income,
    item['income_tax'] as income_tax,
    item['interest_expense'] as interest_expense,
    item['depreciation_amortization'] as depreciation_amortization,
    ifnull(item['impairment'], 0) as impairment,
    item['gain_on_sale'] as gain_on_sale
from statements
