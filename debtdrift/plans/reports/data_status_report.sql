select
    cik, row_number() over (order by data_status, company_name, cik) as position,
    company_name, sector, data_status, latest_period, latest_filed_period, reason_code, reason,
    ebitda_basis
from dashboard_build join status_labels using (cik, data_status)
where reason_code != ''
