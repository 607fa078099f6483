select 1::bigint as attempt, * from $gated_attempt
union all (
    with
        raw_companies as (from sound_companies),
        raw_facts as (from sound_facts),
        raw_filings as (from sound_filings)
    select 2, * from $gated_attempt
)
