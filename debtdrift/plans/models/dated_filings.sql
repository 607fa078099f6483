-- Raw filings beside their typed dates. A date is valid if it prints back as it was written.
select
    *,
    if(left(try_cast(filing_date as date)::text, 10) = filing_date, try_cast(filing_date as date),
        null) as filing_day,
    if(left(try_cast(report_date as date)::text, 10) = report_date, try_cast(report_date as date),
        null) as report_day
from raw_filings
