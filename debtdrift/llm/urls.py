"""URL filtering with curated allow/block rules, falling back to host reputation."""

from collections.abc import Collection, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.llm.reputation import MULTI_LABEL_SUFFIXES, compute_host_reputation
from debtdrift.operators.lookup import Lookup
from debtdrift.sources.scratch import materialize_parquet

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with ``path`` matched as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    long_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages(page_id, url)``.

    The longest matching ``rule`` applies, with ties broken by rule order. If none matches, a page
    is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``.
    Rates are estimated from ``labels(url, is_bad)``, which may include other pages and hosts.

    A URL that is null or lacks ``://`` gets an empty host and path. Label rows without a host or
    ``is_bad`` are ignored, and conflicting labels resolve to bad. With no labels, only rules can
    block a page. Null ids and duplicate pages are preserved, other columns are ignored, and empty
    ``pages`` gives an empty result.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    parsed_pages = pages.select("page_id", *_parse_host_and_path())
    url_labels = labels.groupBy("url").agg(F.expr("max(boolean(is_bad)) as is_bad"))
    url_labels = url_labels.select(*_parse_host_and_path(), "is_bad").where(
        "host != ''"
    )
    all_urls = url_labels.unionByName(
        parsed_pages.drop("page_id"), allowMissingColumns=True
    )
    reputation = compute_host_reputation(
        all_urls, confidence=confidence, long_suffixes=long_suffixes
    )
    host_lookup = Lookup(
        materialize_parquet(reputation.select("host", "bad_rate", "bad_rate_low")),
        "host",
    )

    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        host_lookup.join(parsed_pages, "left", row_id="page_id, path")
        .withColumn("fitting", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            F.get("fitting", 0).alias("rule"),
            F.coalesce(F.get("fitting", 1), reputation_verdict).alias("verdict"),
            "bad_rate",
            "bad_rate_low",
        )
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    url = F.expr("ifnull(string(url), '')")
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    return host.alias("host"), F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias(
        "path"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.lit([host + path, verdict]),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
