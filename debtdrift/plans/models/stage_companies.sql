select cik, ticker, name as company_name, subsector from raw_companies
