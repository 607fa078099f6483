select distinct on (fact_key)
    * exclude (row_id, loaded_at),
    if(row_id is null, 'kept',
        if(fact_key in (select fact_key from raw_facts), 'replaced', 'inserted')) as merge_action
from (select * from raw_facts union all by name select * from fact_loads)
order by loaded_at desc nulls last, row_id desc
