select * from flatten_filings
union all
select * from raw_filings anti join flatten_filings using (filing_key)
