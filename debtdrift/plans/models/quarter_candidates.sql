with lengths (months, shortest, longest) as (
    values (3::bigint, 80, 100), (6, 170, 195), (9, 260, 290), (12, 350, 380)
),
totals as (
    select * from flow_facts join lengths on duration_days between shortest and longest
)
select
    longer.cik, longer.concept, longer.period_start,
    coalesce(shorter.period_end + 1, longer.period_start) as quarter_start,
    longer.period_end, longer.months,
    longer.val - if(longer.months = 3, 0, shorter.val) as val,
    if(longer.months = 3, 'direct', 'ytd_diff') as derivation,
    if(longer.months = 3, abs(91 - longer.duration_days), 1000) as dist
from totals longer
left join totals shorter
    on (shorter.cik, shorter.concept, shorter.period_start, shorter.months)
    = (longer.cik, longer.concept, longer.period_start, longer.months - 3)
where longer.months = 3 or shorter.months is not null
