with pages as (
    select page_no, json_extract(try_cast(body as json), '$.*') as entries from ticker_docs
),
listed as (
    select page_no, unnest(entries) as entry, generate_subscripts(entries, 1) as place from pages
)
select distinct on (ticker) entry ->> 'ticker' as ticker, (entry ->> 'cik_str')::bigint as cik,
    entry ->> 'title' as name
from listed
where ticker is not null and cik is not null
order by page_no desc, place desc
