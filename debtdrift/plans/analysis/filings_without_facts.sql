select
    filing_key, cik, accn, form, filing_date, report_date,
    (select max(filing_date) from stage_filings) - filing_date as days_waiting
from stage_filings anti join raw_facts using (cik, accn)
where form in ('10-K', '10-Q')
