select distinct on (cik, concept, period_end) cik, concept, period_end, val, derivation
from quarter_candidates
order by dist, period_start desc, quarter_start desc
