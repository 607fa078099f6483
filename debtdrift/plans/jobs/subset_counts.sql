-- The rows of each raw company's ticker in the raw tables and the marts.
select 'raw_companies' as table_name, ticker, 1::bigint as row_count from raw_companies
union all select 'raw_facts', ticker, count(t.cik)
    from raw_companies left join raw_facts t using (ticker) group by all
union all select 'raw_filings', ticker, count(t.cik)
    from raw_companies left join raw_filings t using (ticker) group by all
union all select 'credit_ratios', ticker, count(t.cik)
    from raw_companies left join credit_ratios t using (ticker) group by all
union all select 'stress_ranking', ticker, count(t.cik)
    from raw_companies left join stress_ranking t using (ticker) group by all
