select cik, concept, period_end, val, accn, total_debt, debt_method
from stage_facts
join concept_rules using (concept)
left join selected_debt using (cik, period_end)
where measure_name = 'debt' and period_start is null and val < 0
