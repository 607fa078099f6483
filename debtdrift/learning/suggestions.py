"""Suggest unmapped concepts whose values track a known measure.

When a company reports an unmapped concept and a known measure for the same period, their ratio
shows how the two relate. An equivalent concept is close to the measure at nearly every company;
a subcomponent, or a line item of coincidentally similar size, is not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.text import relabel
from debtdrift.operators.extract import explode_fact_records, parse_fact_documents
from debtdrift.operators.merge import latest_per_key
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.scratch import materialize_parquet

# A concept matches a measure for a company if their median ratio is within this tolerance of 1.
TOLERANCE = 0.1
# A concept is suggested if, with 95 percent confidence, it matches for more than half of companies.
Z_SCORE = 1.645
MIN_CONFIDENCE = 0.5

_PERIOD_KEY = ["file_name", "start", "end"]


def suggest_tags(fact_docs: DataFrame, rules: ConceptRules) -> DataFrame:
    """Return the best-matching measure for each unmapped us-gaap USD concept.

    Companies are weighted equally, regardless of filing volume. ``agreement`` is the fraction that
    match, ``confidence`` the lower bound of its Wilson interval, and ``typical_ratio`` the median
    per-company ratio. ``suggested`` flags concepts worth adding to the measure's fallback chain.
    """
    values = materialize_parquet(_get_latest_values(fact_docs))
    unmapped = values.where(~F.col("concept").isin(rules.concepts()))
    company_ratios = (
        unmapped.join(_get_known_measures(values, rules), _PERIOD_KEY)
        .groupBy("concept", "measure_name", "file_name")
        .agg(
            F.expr("percentile_approx(val / known, 0.5) as ratio"),
            F.expr("count(*) as periods"),
        )
    )
    match_stats = company_ratios.groupBy("concept", "measure_name").agg(
        F.expr("count(*) as companies"),
        F.expr("sum(periods) as periods"),
        F.expr("percentile_approx(ratio, 0.5) as typical_ratio"),
        F.expr(f"avg(int(abs(ratio - 1) <= {TOLERANCE})) as agreement"),
    )
    scored = match_stats.withColumns(
        {
            "confidence": _wilson_lower_bound(),
            "closeness": F.expr("-abs(ln(typical_ratio))"),
        }
    )
    best_matches = latest_per_key(
        scored, ["concept"], ["confidence", "closeness"]
    ).drop("closeness")
    return best_matches.withColumn("suggested", F.col("confidence") > MIN_CONFIDENCE)


def _get_latest_values(fact_docs: DataFrame) -> DataFrame:
    records = explode_fact_records(
        parse_fact_documents(fact_docs), "file_name", "fetch_id"
    ).selectExpr(
        "file_name",
        "ifnull(record.start, '') as start",
        "record.end",
        "concept",
        "record.filed",
        "fetch_id",
        "record.val",
    )
    latest = latest_per_key(records, [*_PERIOD_KEY, "concept"], ["filed", "fetch_id"])
    return latest.drop("filed", "fetch_id")


def _get_known_measures(values: DataFrame, rules: ConceptRules) -> DataFrame:
    """Resolve each measure per company and period: largest value for debt, else by concept priority."""
    measures = rules.measures()
    mapped = values.where(F.col("concept").isin(list(measures))).withColumns(
        {
            "measure_name": relabel("concept", measures),
            "choice": F.array_position(F.lit(rules.concepts()), F.col("concept")),
        }
    )
    known_value = F.expr(
        "min_by(val, if(measure_name = 'debt', -val, choice)) as known"
    )
    return (
        mapped.groupBy(*_PERIOD_KEY, "measure_name")
        .agg(known_value)
        .where("known != 0")
    )


def _wilson_lower_bound() -> Column:
    weight = f"({Z_SCORE**2}D / companies)"
    margin = f"sqrt({weight} * agreement * (1 - agreement) + {weight} * {weight} / 4)"
    return F.expr(
        f"if(agreement = 0, 0D, (agreement + {weight} / 2 - {margin}) / (1 + {weight}))"
    )
