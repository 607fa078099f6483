with listed (model, cik) as (
    select 'stage_facts', cik from stage_facts
    union all select 'stage_filings', cik from stage_filings
    union all select 'quarterly_panel', cik from quarterly_panel
    union all select 'credit_ratios', cik from credit_ratios
)
select model, cik, count(*) as n from listed anti join stage_companies using (cik) group by all
