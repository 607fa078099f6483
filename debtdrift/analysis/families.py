"""Group companies into corporate families based on joint filings and reused tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.operators.components import connected_components
from debtdrift.operators.lookup import Lookup
from debtdrift.sources.scratch import materialize


def filer_groups(raw_filings: DataFrame, raw_companies: DataFrame) -> DataFrame:
    """Return each CIK with the minimum CIK and the size of its connected component."""
    identifiers = raw_filings.selectExpr(
        "cik", "stack(2, 'accn ' || accn, 'ticker ' || ticker) as mark"
    )
    identifiers = identifiers.union(
        raw_companies.selectExpr("cik", "'ticker ' || ticker")
    )
    identifiers = materialize(identifiers.distinct())
    # Linking CIKs that share an identifier to one hub gives the same components as all-pairs edges.
    grouped = identifiers.groupBy("mark").agg(
        F.expr("min(cik) as hub"), F.expr("count(*) as holders")
    )
    hubs = Lookup(materialize(grouped.where("holders > 1").drop("holders")), "mark")
    edges = hubs.join(identifiers, "inner", row_id="cik").selectExpr(
        "cik as a", "hub as b"
    )

    components = connected_components(edges).withColumnRenamed("node", "cik")
    companies = identifiers.select("cik").distinct()
    return companies.join(components, "cik", "left").selectExpr(
        "cik", "ifnull(component, cik) as group_cik", "ifnull(members, 1) as group_size"
    )
