with daily as (
    select distinct on (fact_id, filed) * from fact_versions order by (accn, fact_key) desc
),
openings as (
    select own.*
    from daily own
    asof left join daily former on former.fact_id = own.fact_id and former.filed < own.filed
    where former.filed is null or former.val is distinct from own.val
)
select
    fact_id, row_number() over spells as revision, cik, val, lag(val) over spells as previous_val,
    accn, filed as valid_from, lead(filed) over spells as valid_to
from openings
window spells as (partition by fact_id order by filed)
