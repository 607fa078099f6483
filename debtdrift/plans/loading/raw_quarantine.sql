with reasons (table_name, row_key, cik, reason) as (
    select 'raw_companies', ticker, cik,
        if(ticker > min(ticker) over (partition by cik), 'repeated_cik', null)
    from raw_companies
    union all
    select 'raw_facts', fact_key, cik, case
        when cik not in (select cik from raw_companies) then 'unknown_company'
        when end_day is null or filed_day is null then 'bad_date'
        when val is null then 'null_value' end
    from dated_facts
    union all
    select 'raw_filings', filing_key, cik, case
        when cik not in (select cik from raw_companies) then 'unknown_company'
        when filing_day is null then 'bad_date' end
    from dated_filings
)
select * from reasons where reason is not null
