with firsts as (
    select distinct on (cik, report_date)
        cik, report_date as period_end, filing_date, form,
        filing_date - report_date - if(form = '10-K', 90, 45) as days_late
    from stage_filings
    where form in ('10-K', '10-Q') and report_date is not null
    order by filing_date, form
),
punctual as (select * from firsts where days_late <= 0)
select own.*, (
    select count(*) from firsts
    where cik = own.cik and period_end <= own.period_end
        and period_end > ifnull(punctual.period_end, '-infinity')
) as streak
from firsts own
asof left join punctual on punctual.cik = own.cik and punctual.period_end < own.period_end
where own.days_late > 0
