select 'stage_companies' as model, 'staging' as layer, 'view' as stored_as, count(*) as row_count,
    count(distinct cik) as companies
from stage_companies
union all select 'stage_facts', 'staging', 'view', count(*), count(distinct cik) from stage_facts
union all select 'stage_filings', 'staging', 'view', count(*), count(distinct cik)
    from stage_filings
union all select 'quarterly_balances', 'intermediate', 'view', count(*), count(distinct cik)
    from quarterly_balances
union all select 'quarterly_flows', 'intermediate', 'table', count(*), count(distinct cik)
    from quarterly_flows
union all select 'quarterly_panel', 'intermediate', 'view', count(*), count(distinct cik)
    from quarterly_panel
union all select 'credit_ratios', 'marts', 'table', count(*), count(distinct cik) from credit_ratios
union all select 'stress_ranking', 'marts', 'table', count(*), count(distinct cik)
    from stress_ranking
