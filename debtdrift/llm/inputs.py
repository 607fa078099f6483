"""Read corpus tables and select the input columns for the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtdrift.sources.tables import TableFolder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns, including any that the operators do not use."""
    return spark.read.parquet(TableFolder(spark, data_dir).path(name))


def readable(text: Column) -> Column:
    """Make text safe to decode: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` sanitised by `readable`, and any extra SQL expressions.

    Operators start from this projection to avoid name collisions with other input columns.
    """
    text = readable(F.col("text")).alias("text")
    return docs.select(
        F.expr("bigint(doc_id) as doc_id"), text, *map(F.expr, extra_exprs)
    )
