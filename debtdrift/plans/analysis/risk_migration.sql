with counted as (
    select year(own.period_end) as move_year, former.level as from_level, own.level as to_level,
        count(*) as moves
    from quarter_risk_levels own
    asof join quarter_risk_levels former on former.cik = own.cik
        and former.period_end < own.period_end
    where own.period_end - former.period_end between 80 and 100
    group by all
)
select *, moves / sum(moves) over (partition by move_year, from_level) as move_share from counted
