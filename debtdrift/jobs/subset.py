"""Build a small subset of the raw tables for testing changes on a few companies."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.jobs.build import build_models, store_raw_tables
from debtdrift.jobs.quality import check_models, store_quality_report
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.settings import create_literal_df
from debtdrift.sources.tables import RawTables
from debtdrift.sources.warehouse import Warehouse


def subset_by_ticker(raw: RawTables, tickers: Sequence[str]) -> RawTables:
    """Filter each table on its own ticker column. The filter is pushed down to the Parquet scan."""
    return RawTables(*(df.where(F.col("ticker").isin(list(tickers))) for df in raw))


def build_subset(
    raw: RawTables, target: Warehouse, tickers: Sequence[str], rules: ConceptRules
) -> DataFrame:
    """Write the subset to ``target``, build and check the models there, and return row counts."""
    subset = store_raw_tables(target, subset_by_ticker(raw, tickers))
    models = build_models(target, subset, rules)
    store_quality_report(target, check_models(models))
    marts = {name: models[name] for name in ("credit_ratios", "stress_ranking")}
    return count_rows_by_ticker(subset.by_name() | marts, tickers)


def count_rows_by_ticker(
    tables: Mapping[str, DataFrame], tickers: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` per table and ticker, with 0 for listed tickers that have no rows."""
    spark = next(iter(tables.values())).sparkSession
    expected = [(name, ticker, False) for name in tables for ticker in tickers]
    placeholders = create_literal_df(
        spark, expected, "table_name string, ticker string, is_row boolean"
    )
    tagged_dfs = [
        df.selectExpr(f"'{name}'", "ticker", "true") for name, df in tables.items()
    ]
    combined = reduce(DataFrame.union, tagged_dfs, placeholders)
    return combined.groupBy("table_name", "ticker").agg(
        F.count_if("is_row").alias("row_count")
    )
