-- The tightest bounds in force at each date of the ratio table.
select
    cik, period_end,
    min(if(max_leverage > 0, max_leverage, null)) as max_leverage,
    max(if(min_coverage > 0, min_coverage, null)) as min_coverage
from credit_ratios join covenants using (cik)
where left(try_cast(valid_from as date)::text, 10) = valid_from
    and left(try_cast(valid_to as date)::text, 10) is not distinct from valid_to
    and valid_from <= period_end::text
    and ifnull(period_end::text < valid_to, true)
group by all
