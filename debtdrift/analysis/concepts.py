"""Profile which concepts filers use and which of them are not extracted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.operators.merge import latest_per_key
from debtdrift.sources.documents import parse_bodies
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.schemas import FACTS_OUTLINE_JSON_SCHEMA

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def concept_census(fact_docs: DataFrame, rules: ConceptRules) -> DataFrame:
    """Count documents and records by taxonomy, concept and unit in each file's latest valid fetch.

    Each document is reduced to record counts during parsing, so no individual records are shuffled.
    """
    outline_sql = """flatten(transform(map_entries(doc.facts), taxonomy ->
        flatten(array_compact(transform(ifnull(map_entries(taxonomy.value), array()), concept ->
            transform(map_entries(concept.value.units), unit -> named_struct(
                'taxonomy', taxonomy.key, 'concept', concept.key,
                'unit', unit.key, 'records', array_size(unit.value))))))))"""
    outlines = (
        parse_bodies(fact_docs, FACTS_OUTLINE_JSON_SCHEMA)
        .where("doc.facts is not null")
        .selectExpr("file_name", "fetch_id", f"{outline_sql} as outline")
    )
    counts = (
        latest_per_key(outlines, ["file_name"], ["fetch_id"])
        .selectExpr("inline(outline)")
        .where("records > 0")
        .groupBy("taxonomy", "concept", "unit")
        .agg(F.expr("count(*) as documents"), F.expr("sum(records) as n_records"))
    )
    has_rule = F.col("concept").isin(rules.concepts())
    return counts.withColumn(
        "extracted", has_rule & F.expr("taxonomy = 'us-gaap' and unit = 'USD'")
    )


def approx_tag_usage(raw_facts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct companies and filings per concept and fiscal year.

    The yearly HyperLogLog sketches are merged into an ``all`` rollup, so the facts are read once
    and only sketches are shuffled.
    """
    yearly = raw_facts.groupBy("concept", "fy").agg(
        F.expr("count(*) as n_rows"),
        F.expr(f"hll_sketch_agg(cik, {HLL_LG_CONFIG_K}) as companies"),
        F.expr(f"hll_sketch_agg(xxhash64(accn), {HLL_LG_CONFIG_K}) as filings"),
    )
    return (
        yearly.selectExpr(
            "*", "stack(2, ifnull(string(fy), 'unknown'), 'all') as fiscal_year"
        )
        .groupBy("concept", "fiscal_year")
        .agg(
            F.expr("sum(n_rows) as n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(companies)) as companies"),
            F.expr("hll_sketch_estimate(hll_union_agg(filings)) as filings"),
        )
    )
