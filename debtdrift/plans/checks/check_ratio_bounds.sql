select quarter_id, ticker, debt_to_ebitda, interest_coverage
from credit_ratios
where 0.5 > interest_coverage or debt_to_ebitda > if(interest_coverage > 100, 2, 60)
