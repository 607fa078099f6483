select distinct on (filing_key)
    * exclude (row_id, loaded_at),
    if(row_id is null, 'kept',
        if(filing_key in (select filing_key from raw_filings), 'replaced', 'inserted'))
        as merge_action
from (select * from raw_filings union all by name select * from filing_loads)
order by loaded_at desc nulls last, row_id desc
