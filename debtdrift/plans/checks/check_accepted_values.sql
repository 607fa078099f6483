with listed (model, column_name, bad_value, accepted) as (
    select 'quarterly_flows', 'derivation', derivation, ['direct', 'ytd_diff'] from quarterly_flows
    union all select 'raw_facts', 'form', form, ['10-K', '10-Q', '10-K/A', '10-Q/A'] from raw_facts
    union all select 'raw_facts', 'fp', fp, ['FY', 'Q1', 'Q2', 'Q3'] from raw_facts
    union all select 'raw_filings', 'form', form, ['10-K', '10-Q', '10-K/A', '10-Q/A']
        from raw_filings
    union all select 'raw_companies', 'subsector', subsector, [
        'data_center', 'gaming_netlease', 'healthcare', 'hotel', 'industrial', 'life_science',
        'office', 'residential', 'retail', 'specialty', 'storage', 'tower'
    ] from raw_companies
)
select model, column_name, bad_value, count(*) as n
from listed
where not list_contains(accepted, bad_value)
group by all
