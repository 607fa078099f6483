-- The entries of the filing histories that are annual or quarterly reports.
select
    fetch_id, file_name, place, accns[place] as accn, forms[place] as form,
    filing_dates[place] as filing_date, report_dates[place] as report_date
from (select *, unnest(generate_series(1, list_min(lengths))) as place from filing_histories)
where regexp_full_match(forms[place], '10-[KQ](/A)?')
