-- The document name of every watched company.
select format('CIK{:010d}.json', cik) as file_name, cik, min(ticker) as ticker
from load_companies
group by cik
