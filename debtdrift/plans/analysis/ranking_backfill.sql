(with cut_off as (select date '2024-12-31') select * from $ranking_at_cut_off)
union all (with cut_off as (select date '2025-03-31') select * from $ranking_at_cut_off)
union all (with cut_off as (select date '2025-06-30') select * from $ranking_at_cut_off)
union all (with cut_off as (select date '2025-09-30') select * from $ranking_at_cut_off)
union all (with cut_off as (select date '2025-12-31') select * from $ranking_at_cut_off)
union all (with cut_off as (select date '2026-03-31') select * from $ranking_at_cut_off)
union all (with cut_off as (select date '2026-06-30') select * from $ranking_at_cut_off)
union all (with cut_off as (select date '2026-09-30') select * from $ranking_at_cut_off)
