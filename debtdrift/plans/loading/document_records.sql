-- Every record of every readable facts document.
with taxonomies as (
    select fetch_id, file_name, unnest(map_entries(from_json(
        try_cast(body as json) -> 'facts', '"map(text, map(text, struct(units map(text, json[]))))"'
    ))) as taxonomy
    from fact_docs
),
concepts as (
    select fetch_id, file_name, taxonomy.key as taxonomy,
        unnest(map_entries(taxonomy.value)) as concept from taxonomies
),
units as (
    select * replace (concept.key as concept), unnest(map_entries(concept.value.units)) as unit
    from concepts
)
select * replace (unit.key as unit), unnest(unit.value) as record,
    generate_subscripts(unit.value, 1) as place
from units
