"""Cluster companies into peer groups by credit profile instead of hand-picked subsectors."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.numbers import share_of_others
from debtdrift.operators.ordering import count_smaller
from debtdrift.sources.scratch import materialize

# A credit profile is a company's percentile rank among all ranked companies on four metrics.
PROFILE_FEATURES = {
    "leverage_pct": "latest_debt_to_ebitda",
    "coverage_pct": "latest_interest_coverage",
    "leverage_slope_pct": "leverage_slope_per_yr",
    "coverage_slope_pct": "coverage_slope_per_yr",
}
# K-means has converged once at most this fraction of companies would change cluster.
CONVERGENCE_TOLERANCE = 0.015
MAX_ITERATIONS = 100

# Initial clusters: high or low leverage, rising or falling, with the high and rising quadrant
# split further by coverage.
_INITIAL_CLUSTER_SQL = """if(leverage_pct >= 0.5 and leverage_slope_pct >= 0.5 and coverage_pct < 0.25, 4,
    2 * int(leverage_pct >= 0.5) + int(leverage_slope_pct >= 0.5))"""


def build_credit_profiles(ranked_companies: DataFrame) -> DataFrame:
    """Convert the four metrics to percentile ranks to normalise scale and limit outlier impact."""
    ranks = count_smaller(
        ranked_companies.select("cik", *PROFILE_FEATURES.values()),
        PROFILE_FEATURES,
        row_id="cik",
    )
    return ranks.select(
        "cik",
        *(share_of_others(name, "peers").alias(name) for name in PROFILE_FEATURES),
    )


def assign_peer_clusters(ranked_companies: DataFrame) -> DataFrame:
    """Return each company's profile with a k-means ``cluster_id`` from 0 to 4.

    MLlib's k-means does not accept initial centroids. Initialising from an analyst-style split
    makes the result deterministic and at least as compact as that split, since no iteration
    increases within-cluster variance. Each iteration is one aggregation returning five centroids.
    """
    profiles = materialize(build_credit_profiles(ranked_companies))
    previous_cluster = F.lit(-1)
    current_cluster = F.expr(_INITIAL_CLUSTER_SQL)
    for _ in range(MAX_ITERATIONS):
        clusters = (
            profiles.groupBy(current_cluster.alias("cluster_id"))
            .agg(
                F.expr(
                    f"array({', '.join(f'avg({name})' for name in PROFILE_FEATURES)}) as mean"
                ),
                F.expr("count(*) as members"),
                F.count_if(current_cluster != previous_cluster).alias("moved"),
            )
            .collect()
        )
        if sum(c.moved for c in clusters) <= CONVERGENCE_TOLERANCE * sum(
            c.members for c in clusters
        ):
            break
        previous_cluster = current_cluster
        current_cluster = _nearest_centroid({c.cluster_id: c.mean for c in clusters})
    return profiles.withColumn("cluster_id", previous_cluster.cast("bigint"))


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return the nearest centroid's id. Passing centroids as one literal avoids recompilation."""
    centroids_json = json.dumps(
        [{"id": cluster_id, "mean": mean} for cluster_id, mean in centroids.items()]
    )
    centroids_col = F.from_json(
        F.lit(centroids_json), "array<struct<id: int, mean: array<double>>>"
    )

    def distance_and_id(centroid: Column) -> Column:
        squared_diffs = (
            F.pow(centroid["mean"][i] - F.col(name), 2)
            for i, name in enumerate(PROFILE_FEATURES)
        )
        return F.struct(sum(squared_diffs), centroid["id"].alias("id"))

    return F.array_min(F.transform(centroids_col, distance_and_id))["id"]
