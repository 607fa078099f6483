-- The four parallel arrays of every filing history, and their lengths.
with histories as (
    select fetch_id, file_name, try_cast(body as json) -> 'filings' -> 'recent' as recent
    from submission_docs
)
select
    fetch_id, file_name,
    recent ->> '$.form[*]' as forms,
    recent ->> '$.accessionNumber[*]' as accns,
    recent ->> '$.filingDate[*]' as filing_dates,
    recent ->> '$.reportDate[*]' as report_dates,
    [len(forms), len(accns), len(filing_dates), len(report_dates)] as lengths
from histories
