with listed as (
    select cik, accn, (min(loaded_at) at time zone 'UTC')::date as listed_on
    from filing_loads
    where form in ('10-K', '10-Q')
    group by all
),
arrived as (
    select cik, accn, (min(loaded_at) at time zone 'UTC')::date as facts_on
    from fact_loads group by all
),
held as (select cik, accn, count(*) as stored_facts from raw_facts group by all)
select
    cik, accn, listed_on, facts_on,
    case
        when stored_facts > 0 then 'stored'
        when facts_on is not null then 'arrived'
        else 'awaiting'
    end as status,
    if(status = 'arrived', facts_on - listed_on, null) as wait_days
from listed left join arrived using (cik, accn) left join held using (cik, accn)
