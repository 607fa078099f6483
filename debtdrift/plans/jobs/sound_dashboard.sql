-- The dashboard's companies for the raw rows that are not set aside.
with
    raw_companies as (from sound_companies),
    raw_facts as (from sound_facts),
    raw_filings as (from sound_filings)
select * from $dashboard_build
