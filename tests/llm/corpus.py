"""Builders for small test corpora. All texts are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtdrift.sources.settings import create_literal_df

# Names of columns that the operators create themselves.
CLASHING_COLUMNS = """
    block blocks bytes cell class_id copies end features host identity label links low matches
    node place pool position query_id rank row row_hash rule score shard signature size slot spans
    start taken target tokens vector verdict version words
""".split()


def words(count: int, seed: int | str) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(count)]


def make_text(count: int, seed: int | str) -> str:
    return " ".join(words(count, seed))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must ignore without failing."""
    extra_columns = [
        name for name in (*CLASHING_COLUMNS, "odd.name") if name not in df.columns
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_columns})


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return with_clashing_columns(create_literal_df(spark, rows, schema))


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")
