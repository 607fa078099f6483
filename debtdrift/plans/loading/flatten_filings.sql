select distinct on (filing_key) concat(cik, '|', accn) as filing_key, accn, cik, ticker, form,
    filing_date, report_date
from listed_reports join watched_files using (file_name)
where accn is not null and filing_date is not null
order by fetch_id desc, place desc
