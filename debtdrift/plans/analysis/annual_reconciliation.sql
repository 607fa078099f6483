select
    fact_id, annual.cik, annual.concept, annual.period_end, annual.val as annual_val,
    count(part.val) as n_quarters,
    sum(part.val) as quarter_sum,
    case sign(n_quarters - 4)
        when -1 then 'incomplete'
        when 1 then 'overlapping'
        else if(abs(sum(part.val::decimal(30, 4)) - annual_val::decimal(30, 4)) <= 1, 'matches',
            'differs')
    end as status
from flow_facts annual
left join quarterly_flows part
    on part.cik = annual.cik and part.concept = annual.concept
    and part.period_end between annual.period_start and annual.period_end
where annual.val is not null and abs(annual.duration_days - 365) <= 15
group by 1, 2, 3, 4, 5
