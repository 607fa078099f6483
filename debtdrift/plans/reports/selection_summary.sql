select
    filter_id,
    count(cik) as shown,
    count(stress_rank) as ranked,
    count(if(listed.trend = 'Drifting toward stress', cik, null)) as drifting,
    count(if(listed.risk_level = 'High', cik, null)) as high_risk,
    count(if(listed.data_status = 'Ranked, awaiting SEC data', cik, null)) as awaiting
from report_filters left join filtered_ranking listed using (filter_id)
group by filter_id
