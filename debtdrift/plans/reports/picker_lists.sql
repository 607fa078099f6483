select *, row_number() over (partition by list_name order by label, item_value) as position
from (
    select 'sector' as list_name, sector as item_value, sector as label from display_labels
    union
    select 'company', ticker, company_name from display_labels
)
