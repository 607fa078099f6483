select 'raw_facts' as model, 'period_end' as column_name, fact_key as row_key
from raw_facts where period_end is null
union all select 'raw_facts', 'val', fact_key from raw_facts where val is null
union all select 'raw_facts', 'filed', fact_key from raw_facts where filed is null
union all select 'raw_filings', 'filing_date', filing_key from raw_filings where filing_date is null
union all select 'stage_facts', 'cik', fact_id from stage_facts where cik is null
union all select 'stage_facts', 'period_end', fact_id from stage_facts where period_end is null
union all select 'stage_facts', 'val', fact_id from stage_facts where val is null
