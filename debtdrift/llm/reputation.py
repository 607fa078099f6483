"""Empirical Bayes host reputation scores from labelled pages.

Each host's bad-page rate has a beta prior centred on its registered domain. The domain's prior is
centred on its public suffix, and the suffix's on the whole crawl. Shrinkage at each level is
estimated by the method of moments. Counts are rolled up using effective sample sizes so that one
large host cannot dominate its domain, and each child's prior excludes its own data (leave-one-out).
"""

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.operators.lookup import Lookup
from debtdrift.sources.scratch import materialize_parquet

# Common multi-label public suffixes. Top-level domains are always suffixes and need not be listed.
MULTI_LABEL_SUFFIXES = tuple("""
    ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.jp ne.jp co.kr co.in co.za com.ar
    com.br com.cn com.mx com.tr blogspot.com github.io herokuapp.com s3.amazonaws.com
    """.split())
# Fallback intraclass correlation of page labels, used when no parent has two groups to compare.
DEFAULT_CORRELATION = 0.1

_CORRELATION_RANGE = (0.001, 0.5)
_MAX_SUFFIX_LABELS = 4
_LEVELS = ("site", "domain", "suffix", "crawl")


def compute_host_reputation(
    pages: DataFrame,
    *,
    confidence: float = 0.95,
    long_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return one row per ``host`` in ``pages(host, is_bad)``. A null ``is_bad`` means unlabelled.

    ``bad_rate`` is the posterior mean and ``bad_rate_low`` is the lower credible bound at the given
    ``confidence``. Unlabelled hosts fall back to their prior. Hosts that differ only in userinfo,
    port or a trailing dot are normalized to one site and share its ``labelled`` and ``bad`` counts.
    """
    counts = pages.groupBy("host").agg(
        F.expr("count(is_bad) as labelled"), F.expr("count_if(is_bad) as bad")
    )
    hosts = materialize_parquet(_with_ancestors(counts, long_suffixes))
    sites = _with_posteriors(_aggregate_children(hosts, _LEVELS, "1"), _LEVELS)
    alpha = F.col("alpha")
    beta = F.col("total") - F.col("alpha")
    site_scores = sites.select(
        "site",
        "domain",
        "labelled",
        "bad",
        F.expr("alpha / total as bad_rate"),
        beta_lower_bound(alpha, beta, confidence).alias("bad_rate_low"),
    )
    return hosts.select("host", "site").join(site_scores, "site").drop("site")


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` beta quantile using Paulson's cube-root approximation.

    The error is up to 0.02 for shape parameters near 1, and below 0.003 when both are at least 3.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    z = NormalDist().inv_cdf(confidence)
    # The approximation requires beta >= 0.5. Clamping is conservative: it can only lower the bound.
    beta = F.greatest(beta, F.lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    sqrt_discriminant = F.sqrt(
        F.greatest(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b, F.lit(0.0))
    )
    root = F.try_divide(
        (1 - a) ** 2 - z * z * a, (1 - a) * (1 - b) + z * sqrt_discriminant
    )
    odds = root**3 * alpha / beta
    return F.when(1 - a > z * F.sqrt(a), F.try_divide(odds, 1 + odds)).otherwise(0.0)


def _with_ancestors(hosts: DataFrame, long_suffixes: Collection[str]) -> DataFrame:
    """Add the site, domain, suffix and crawl columns. An IP address is its own domain."""

    def get_last_labels(num_labels: int) -> Column:
        return F.substring_index("site", ".", -num_labels)

    is_ip_address = F.col("site").rlike(r"^([0-9.]+|\[.*\])$")
    suffix = F.when(is_ip_address, "")
    domain = F.when(is_ip_address, F.col("site"))
    for num_labels in range(_MAX_SUFFIX_LABELS, 1, -1):
        is_known_suffix = get_last_labels(num_labels).isin(list(long_suffixes))
        suffix = suffix.when(is_known_suffix, get_last_labels(num_labels))
        domain = domain.when(is_known_suffix, get_last_labels(num_labels + 1))
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?$", "")
    return hosts.withColumn("site", F.coalesce(site, F.lit(""))).withColumns(
        {
            "domain": domain.otherwise(get_last_labels(2)),
            "suffix": suffix.otherwise(get_last_labels(1)),
            "crawl": F.lit(""),
        }
    )


def _aggregate_children(
    children: DataFrame, levels: tuple[str, ...], weight: str
) -> DataFrame:
    weighted_sums = (
        F.expr(f"sum({column} * {weight}) as {column}")
        for column in ("labelled", "bad")
    )
    return materialize_parquet(children.groupBy(*levels).agg(*weighted_sums))


def _with_posteriors(groups: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Add each group's posterior: ``alpha`` bad pages out of ``total``, including prior pseudocounts."""
    if len(levels) == 1:
        return groups.selectExpr("*", "bad + 0.5D as alpha", "labelled + 1D as total")
    level, parent_level = levels[:2]
    correlation = _estimate_intraclass_correlation(groups, parent_level)
    weight = _page_weight_sql(correlation)
    parents = _with_posteriors(
        _aggregate_children(groups, levels[1:], weight), levels[1:]
    )
    parent_posteriors = parents.selectExpr(
        parent_level, "alpha as parent_alpha", "total as parent_total"
    )
    leave_one_out_total = f"(parent_total - labelled * {weight})"
    prior_rate = f"(parent_alpha - bad * {weight}) / {leave_one_out_total}"
    # Widen the prior to account for uncertainty in the parent's own rate.
    prior_strength = f"(1 / ({correlation}D + (1 - {correlation}D) / ({leave_one_out_total} + 1)) - 1)"
    return (
        Lookup(materialize_parquet(parent_posteriors), parent_level)
        .join(groups, "inner", row_id=level)
        .selectExpr(
            *groups.columns,
            f"bad + {prior_strength} * greatest({prior_rate}, 1e-9) as alpha",
            f"labelled + {prior_strength} as total",
        )
    )


def _page_weight_sql(correlation: float) -> str:
    """Return SQL for a page's weight in the parent estimate: its group's inverse design effect."""
    return f"(1 / (1 + (greatest(labelled, 1) - 1) * {correlation}D))"


def _estimate_intraclass_correlation(groups: DataFrame, parent_level: str) -> float:
    """Estimate intraclass correlation from the variance between sibling groups beyond sampling noise.

    Uses Kleinman's weighted moment estimator so that no single large group dominates.
    """
    effective_size = f"labelled * {_page_weight_sql(DEFAULT_CORRELATION)} as size"
    parent_stats = (
        groups.where("labelled > 0")
        .selectExpr(parent_level, "labelled", "bad / labelled as share", effective_size)
        .groupBy(parent_level)
        .agg(
            F.expr("sum(size * share) / sum(size) as rate"),
            F.expr(
                "sum(size * share * share) - pow(sum(size * share), 2) / sum(size) as scatter"
            ),
            F.expr(
                "sum(size / labelled) - sum(size * size / labelled) / sum(size) as noise"
            ),
            F.expr("sum(size) - sum(size * size) / sum(size) as reach"),
        )
    )
    excess_variance, max_excess_variance = parent_stats.selectExpr(
        "sum(scatter - rate * (1 - rate) * noise)",
        "sum(rate * (1 - rate) * (reach - noise))",
    ).first()
    if (max_excess_variance or 0) < 1e-6:
        return DEFAULT_CORRELATION
    lower_bound, upper_bound = _CORRELATION_RANGE
    return round(
        min(max(excess_variance / max_excess_variance, lower_bound), upper_bound), 6
    )
