with recursive spans as (
    select cik, concept, period_start - 1 as opening, period_end as closing, val
    from flow_facts
    where val is not null and duration_days >= 1
),
steps as (
    select cik, concept, opening as day, closing as next_day, val from spans
    union all
    select cik, concept, closing, opening, -val from spans
),
walks (cik, concept, origin, day, links, total) using key (cik, concept, origin, day) as (
    select distinct cik, concept, day, day, 0::bigint, 0::double from steps
    union all
    select walks.cik, walks.concept, walks.origin, next_day, min(links) + 1, min(total + val)
    from walks join steps using (cik, concept, day)
    where (walks.cik, walks.concept, walks.origin,
        next_day) not in (select (cik, concept, origin, day) from recurring.walks)
    group by all
)
select cik, concept, origin + 1 as quarter_start, day as period_end, links, total as val
from walks
where day - origin between 80 and 100
    and (cik, concept, day) not in (select (cik, concept, period_end) from quarterly_flows)
