with raw_facts as (from fact_loads)
select
    to_timestamp(floor(epoch(loaded_at) / 600) * 600) as window_start,
    form,
    count(*) as deliveries,
    count(distinct row_id) as n_rows,
    count(distinct cik) as companies,
    count(distinct row_id) filter (filed_day + 7 < (loaded_at at time zone 'UTC')::date) as old_rows
from $dated_facts
group by all
