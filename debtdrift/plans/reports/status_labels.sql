select
    company.cik,
    if(has_enough_history, level, 'n/a') as risk_level,
    if(has_enough_history,
        if(drifting_toward_stress, 'Drifting toward stress', 'Stable or improving'), 'Not ranked')
        as trend,
    if(has_enough_history, if(is_sec_lag, 'Ranked, awaiting SEC data', 'Ranked, up to date'),
        'Not ranked') as data_status,
    if(has_enough_history, if(is_sec_lag, 'sec_lag', ''), rank_status) as reason_code,
    map {
        '': '',
        'insufficient_history':
            'A trend needs 6 usable quarters or more, spanning at most 800 days.',
        'not_current': 'The last usable quarter trails the market by more than 280 days.',
        'sec_lag': 'A later report has been filed, but its figures are not available as data yet.'
    }[reason_code] as reason
from stress_ranking company
join quarter_risk_levels latest on latest.cik = company.cik and period_end = latest_period
