-- The us-gaap USD records of listed concepts, field by field.
select
    fetch_id, file_name, concept, place,
    record ->> 'start' as period_start, record ->> 'end' as period_end,
    (record ->> 'val')::double as val,
    record ->> 'accn' as accn, (record ->> 'fy')::bigint as fy, record ->> 'fp' as fp,
    record ->> 'form' as form, record ->> 'filed' as filed, record ->> 'frame' as frame,
    regexp_full_match(form, '10-[KQ](/A)?') as is_report,
    (period_end || val || accn || filed) is not null as is_complete
from document_records semi join concept_rules using (concept)
where taxonomy = 'us-gaap' and unit = 'USD'
