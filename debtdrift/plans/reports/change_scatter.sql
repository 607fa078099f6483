select filter_id, cik, company.company_name, company.sector, lev_change, cov_change
from filtered_ranking join dashboard_build company using (cik)
where rank_status = 'ranked'
