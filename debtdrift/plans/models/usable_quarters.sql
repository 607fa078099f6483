-- The quarters that have both ratios.
select * from credit_ratios where debt_to_ebitda + interest_coverage is not null
