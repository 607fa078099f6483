-- Raw facts beside their typed dates. A date is valid if it prints back as it was written.
select
    *,
    if(left(try_cast(period_start as date)::text, 10) = period_start,
        try_cast(period_start as date), null) as start_day,
    if(left(try_cast(period_end as date)::text, 10) = period_end, try_cast(period_end as date),
        null) as end_day,
    if(left(try_cast(filed as date)::text, 10) = filed, try_cast(filed as date), null) as filed_day
from raw_facts
