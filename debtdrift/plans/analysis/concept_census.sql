select
    taxonomy, concept, unit, count(distinct fetch_id) as documents, count(*) as n_records,
    taxonomy = 'us-gaap' and unit = 'USD'
        and concept in (select concept from concept_rules) as extracted
from document_records
where fetch_id in (
    select max(fetch_id) from fact_docs
    where json_type(try_cast(body as json), '$.facts') = 'OBJECT'
    group by file_name
)
group by taxonomy, concept, unit
