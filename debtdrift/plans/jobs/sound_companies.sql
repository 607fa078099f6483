-- The raw companies that are not set aside.
select * from raw_companies
where ticker not in (select row_key from raw_quarantine where table_name = 'raw_companies')
