-- The raw facts that are not set aside.
select * from raw_facts
where fact_key not in (select row_key from raw_quarantine where table_name = 'raw_facts')
