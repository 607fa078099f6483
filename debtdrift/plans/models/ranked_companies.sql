-- The trends of the companies that can be ranked.
select trend.*
from company_trends trend join rank_eligibility using (cik) where rank_status = 'ranked'
