-- The raw filings that are not set aside.
select * from raw_filings
where filing_key not in (select row_key from raw_quarantine where table_name = 'raw_filings')
