-- The staged facts that are flows over a period.
select fact.*
from stage_facts fact join concept_rules using (concept)
where kind = 'flow' and period_start is not null
