-- Every accepted version of every fact.
select
    concat(cik, '|', concept, '|', start_day, '|', end_day) as fact_id,
    cik, ticker, concept, start_day as period_start, end_day as period_end,
    end_day - start_day + 1 as duration_days,
    val, accn, form, filed_day as filed, fact_key
from dated_facts
where end_day is not null and filed_day is not null
