with earlier as (select distinct on (cik) * from raw_companies order by ticker),
later as (select distinct on (cik) * from load_companies order by ticker)
select
    cik,
    case
        when earlier.ticker is null then 'added'
        when later.ticker is null then 'dropped'
        else 'changed'
    end as change_type,
    earlier.ticker as old_ticker, later.ticker as new_ticker,
    earlier.name as old_name, later.name as new_name,
    earlier.subsector as old_subsector, later.subsector as new_subsector
from earlier full join later using (cik)
where (old_ticker, old_name, old_subsector) is distinct from (new_ticker, new_name, new_subsector)
