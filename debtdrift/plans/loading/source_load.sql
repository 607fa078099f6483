with sides (table_name, is_after, cik, row_key, content) as (
    select 'companies', false, cik, ticker, to_json(t) from raw_companies t
    union all select 'companies', true, cik, ticker, to_json(t) from load_companies t
    union all select 'facts', false, cik, fact_key, to_json(t) from raw_facts t
    union all select 'facts', true, cik, fact_key, to_json(t) from load_facts t
    union all select 'filings', false, cik, filing_key, to_json(t) from raw_filings t
    union all select 'filings', true, cik, filing_key, to_json(t) from load_filings t
),
matched as (
    select table_name, cik, row_key, bool_or(not is_after) as was, bool_or(is_after) as stays,
        count(distinct content) as contents
    from sides
    group by all
)
select
    table_name, cik,
    count(*) filter (was) as rows_before,
    count(*) filter (not was) as inserted,
    count(*) filter (contents > 1) as changed,
    count(*) filter (not stays) as removed,
    count(*) filter (stays) as rows_after
from matched
group by all
