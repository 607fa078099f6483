select model, cik, concept, period_end, count(*) as n, count(distinct val) as n_values,
    min(val) as min_val, max(val) as max_val
from (
    select 'quarter_candidates' as model, * from quarter_candidates
    union all by name
    select 'quarterly_flows' as model, * from quarterly_flows
)
group by all
having n > 1
