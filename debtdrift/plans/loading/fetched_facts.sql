-- Raw fact rows with the fetch that supplied each.
select distinct on (fact_key)
    concat(cik, '|', concept, '|', period_start, '|', period_end, '|', accn) as fact_key,
    cik, ticker, concept, period_start, period_end, val, accn, fy, fp, form, filed, frame, fetch_id
from extractable_records join watched_files using (file_name)
where is_report and is_complete
order by fetch_id desc, place desc
