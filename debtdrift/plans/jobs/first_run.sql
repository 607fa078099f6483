with
    raw_companies as (from load_companies),
    raw_facts as (from flatten_company_facts),
    raw_filings as (from flatten_filings)
select * exclude (rank_sort, lev_change, cov_change) from $sound_dashboard
