with listed (model, column_name, key_value) as (
    select 'stage_companies', 'cik', cik::text from stage_companies
    union all select 'stage_companies', 'ticker', ticker from stage_companies
    union all select 'stage_facts', 'fact_id', fact_id from stage_facts
    union all select 'stage_filings', 'filing_key', filing_key from stage_filings
    union all select 'fact_loads', 'fact_key', fact_key from fact_loads
    union all select 'filing_loads', 'filing_key', filing_key from filing_loads
)
select *, count(*) as n from listed where key_value is not null group by all having n > 1
