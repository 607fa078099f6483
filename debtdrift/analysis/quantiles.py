"""Peer comparisons using approximate quantiles, which avoid a sort and have bounded error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.arrays import count_below

# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000
GRID_POINTS = 1000


def approx_peer_quantiles(ratios: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of each ratio per subsector and calendar year."""
    unpivoted = ratios.selectExpr(
        "*", "bigint(year(period_end)) as period_year"
    ).unpivot(
        ["subsector", "period_year"],
        ["debt_to_ebitda", "interest_coverage"],
        "metric",
        "value",
    )
    deciles = (
        f"percentile_approx(value, array(0.1, 0.5, 0.9), {SKETCH_ACCURACY}) as deciles"
    )
    return (
        unpivoted.where("value is not null")
        .groupBy("subsector", "period_year", "metric")
        .agg(F.expr("count(*) as n"), F.expr(deciles))
        .selectExpr("*", "deciles[0] as p10", "deciles[1] as p50", "deciles[2] as p90")
        .drop("deciles")
    )


def approx_stress_score(ranked_companies: DataFrame) -> DataFrame:
    """Estimate the stress score to within half a point, without sorting or shuffling companies.

    A single aggregation computes a fixed quantile grid for each slope. Each company's grid
    position is scaled to an integer rank, which is off by at most 0.1% of the peer count and is
    exact for up to a few hundred peers.
    """
    slopes = ("leverage_slope_per_yr", "-coverage_slope_per_yr")
    probs = ", ".join(f"{(i + 0.5) / GRID_POINTS}D" for i in range(GRID_POINTS))
    peer_count, *grids = ranked_companies.selectExpr(
        "count(*)",
        *(
            f"percentile_approx({slope}, array({probs}), {SKETCH_ACCURACY})"
            for slope in slopes
        ),
    ).first()

    def approx_percent_rank(slope: str, grid: list[float] | None) -> Column:
        points = F.from_json(F.lit(str(grid or [])), "array<double>")
        rank = F.round(
            count_below(points, F.expr(slope), GRID_POINTS) / GRID_POINTS * peer_count
        )
        return F.least(rank / max(peer_count - 1, 1), F.lit(1.0))

    leverage_rank, coverage_rank = map(approx_percent_rank, slopes, grids)
    return ranked_companies.select(
        "cik",
        "leverage_slope_per_yr",
        "coverage_slope_per_yr",
        (50 * (leverage_rank + coverage_rank)).alias("approx_score"),
    )
