select * from flatten_company_facts
union all
select * from raw_facts anti join flatten_company_facts using (fact_key)
