with documents as (
    select 'fact_docs' as source_table, fetch_id, file_name, try_cast(body as json) as doc,
        '$.facts' as section from fact_docs
    union all
    select 'submission_docs', fetch_id, file_name, try_cast(body as json), '$.filings.recent'
    from submission_docs
)
select source_table, fetch_id,
    if(json_type(doc) = 'OBJECT', 'missing_section', 'unreadable') as problem, file_name,
    1::bigint as n
from documents
where json_type(doc, section) is distinct from 'OBJECT'
union all
select 'fact_docs', fetch_id, 'incomplete_record', file_name, count(*)
from extractable_records
where form is null or (is_report and not is_complete)
group by all
union all
select 'submission_docs', fetch_id, 'ragged_arrays', file_name,
    list_max(lengths) - list_min(lengths) as n
from filing_histories
where n > 0
union all
select 'submission_docs', fetch_id, 'incomplete_record', file_name, count(*)
from listed_reports
where accn is null or filing_date is null
group by all
