with model_keys (model, column_name, listed) as (
    select 'stage_companies', 'cik', list(cik::text) from stage_companies
    union all select 'stage_companies', 'ticker', list(ticker) from stage_companies
    union all select 'stage_facts', 'fact_id', list(fact_id) from stage_facts
    union all select 'stage_filings', 'filing_key', list(filing_key) from stage_filings
    union all select 'quarterly_panel', 'quarter_id', list(quarter_id) from quarterly_panel
    union all select 'credit_ratios', 'quarter_id', list(quarter_id) from credit_ratios
    union all select 'stress_ranking', 'cik', list(cik::text) from stress_ranking
),
blocking (model, check_name, violations) as (
    select model, 'unique:' || column_name,
        len(list_filter(map_values(list_histogram(listed)), lambda n: n > 1)) from model_keys
    union all select model, 'not_null:' || column_name, len(listed) - list_count(listed)
        from model_keys
    union all select 'stage_facts', 'not_null:cik', count(*) - count(cik) from stage_facts
    union all select 'stage_facts', 'not_null:period_end', count(*) - count(period_end)
        from stage_facts
    union all select 'stage_facts', 'not_null:val', count(*) - count(val) from stage_facts
    union all select 'quarterly_panel', 'not_null:cik', count(*) - count(cik) from quarterly_panel
    union all select 'quarterly_panel', 'not_null:period_end', count(*) - count(period_end)
        from quarterly_panel
    union all select 'credit_ratios', 'not_null:cik', count(*) - count(cik) from credit_ratios
    union all select checked, 'relationship:cik',
        (select sum(n) from check_orphans where model = checked)
        from unnest(['stage_facts', 'stage_filings', 'quarterly_panel',
            'credit_ratios']) models (checked)
    union all select 'quarterly_flows', 'accepted_values:derivation', count(*)
        from check_accepted_values where model = 'quarterly_flows'
    union all select 'quarterly_flows', 'grain', count(*)
        from check_flow_grain where model = 'quarterly_flows'
    union all select 'credit_ratios', 'no_negative_debt', count(*)
        from credit_ratios where total_debt < 0
),
warnings (model, check_name, violations) as (
    select 'credit_ratios', 'check_ratio_bounds', count(*) from check_ratio_bounds
    union all select 'credit_ratios', 'check_debt_plausible', count(*) from check_debt_plausible
    union all select 'credit_ratios', 'check_debt_method_stable', count(*)
        from check_debt_method_stable
    union all select 'stress_ranking', 'freshness_report', count(*) from freshness_report
)
select model, check_name, severity, ifnull(violations, 0)::bigint as violations,
    if(violations > 0, alarm, 'pass') as status
from (
    select *, 'error' as severity, 'fail' as alarm from blocking
    union all select *, 'warn', 'warn' from warnings
)
