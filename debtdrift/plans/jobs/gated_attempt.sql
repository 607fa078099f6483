-- One gated build: a model is skipped if any model upstream of it has a violation.
with rejected (model, violations) as (
    select 'stage_facts', count(*) from dated_facts where end_day is null or filed_day is null
    union all select 'stage_filings', count(*) from dated_filings where filing_day is null
    union all select model, violations from quality_report where severity = 'error'
),
found as (
    select model, row_count, ifnull(sum(violations), 0)::bigint as violations
    from warehouse_build left join rejected using (model)
    group by all
),
lineage (model, upstream) as (values
    ('quarterly_balances', ['stage_facts']),
    ('quarterly_flows', ['stage_facts']),
    ('quarterly_panel', ['stage_facts', 'quarterly_flows']),
    ('credit_ratios', ['stage_companies', 'stage_facts', 'quarterly_flows', 'quarterly_panel']),
    ('stress_ranking',
        ['stage_companies', 'stage_facts', 'stage_filings', 'quarterly_flows', 'quarterly_panel',
        'credit_ratios'])
),
gated as (
    select *, list_has_any(upstream, (select list(model) from found where violations > 0))
        as skipped
    from found left join lineage using (model)
)
select
    model,
    if(skipped, 'skipped', if(violations > 0, 'failed', 'passed')) as status,
    if(skipped, null, violations) as violations,
    if(skipped, null, row_count) as row_count
from gated
