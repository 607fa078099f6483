with selections as (
    select
        filter_id,
        list_transform([sector, data_status, trend],
            lambda sent: if(ifnull(sent, '') in ('', 'undefined', 'null'), '%', lower(sent)))
                as patterns,
        ifnull(try_cast(regexp_extract(min_score, '^[ 0-9.eE+-]+$') as double), 0) as lowest
    from report_filters
)
select
    filter_id, cik,
    row_number() over (partition by filter_id order by stress_rank, company_name, cik) as position,
    stress_rank, company_name, sector, trend, risk_level, stress_score, leverage_path,
    coverage_path, data_status
from selections join dashboard_build
    on lower(sector) like patterns[1] and lower(data_status) like patterns[2]
        and lower(trend) like patterns[3]
    and stress_score >= lowest
