-- Every ratio row with its risk level.
select *, case
    when debt_to_ebitda + interest_coverage is null then 'n/a'
    when debt_to_ebitda < 6 and interest_coverage >= 4 then 'Moderate'
    when debt_to_ebitda < 8 and interest_coverage >= 2.5 then 'Elevated'
    else 'High' end as level
from credit_ratios
