select filing_key, cik, ticker, accn, form, filing_day as filing_date, report_day as report_date
from dated_filings
where filing_day is not null
