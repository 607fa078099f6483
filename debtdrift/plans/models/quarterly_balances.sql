select cik, concept, period_end, val
from stage_facts join concept_rules using (concept)
where kind = 'balance' and period_start is null and val >= 0
