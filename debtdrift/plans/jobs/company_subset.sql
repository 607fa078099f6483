with cut_companies as (select * from raw_companies order by ticker limit 6),
cut_facts as (select * from raw_facts semi join cut_companies using (ticker)),
cut_filings as (select * from raw_filings semi join cut_companies using (ticker))
select * from (
    with
        raw_companies as (from cut_companies),
        raw_facts as (from cut_facts),
        raw_filings as (from cut_filings)
    select * from $subset_counts
)
