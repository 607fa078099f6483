with recursive marks as (
    select cik, 'accn' as kind, accn as mark from raw_filings
    union select cik, 'ticker', ticker from raw_filings
    union select cik, 'ticker', ticker from raw_companies
),
links as (
    select distinct one.cik, other.cik as relative
    from marks one join marks other using (kind, mark)
),
reach (cik, relative) as (
    select * from links
    union
    select reach.cik, links.relative from reach join links on links.cik = reach.relative
)
select cik, min(relative) as group_cik, count(*) as group_size from reach group by cik
