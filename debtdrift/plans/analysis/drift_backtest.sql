with cut_off as (select date '2024-12-31')
select
    drifting_toward_stress as was_drifting,
    case
        when latest_debt_to_ebitda < 6 and latest_interest_coverage >= 4 then 'Moderate'
        when latest_debt_to_ebitda < 8 and latest_interest_coverage >= 2.5 then 'Elevated'
        else 'High' end as level_then,
    count(*) as companies,
    count(*) filter (risk_level != 'n/a') as still_ranked,
    count(*) filter (risk_level = 'High') as high_now,
    high_now / nullif(still_ranked, 0) as high_share
from $ranking_at_cut_off left join status_labels using (cik)
where rank_status = 'ranked'
group by was_drifting, level_then
