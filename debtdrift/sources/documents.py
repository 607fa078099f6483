"""Read and parse source documents landed as JSON files or table rows."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtdrift.sources.tables import TableFolder, TableSource

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


class Documents(NamedTuple):
    """DataFrames for the three document types, one row per fetch, with raw JSON in ``body``."""

    tickers: DataFrame
    facts: DataFrame
    submissions: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, input_dir: str) -> Self:
        """Read a directory's document tables if present, falling back to its JSON files."""
        tables = TableFolder(spark, input_dir)
        return (
            cls.from_tables(tables)
            if "ticker_docs" in tables
            else cls.from_files(spark, input_dir)
        )

    @classmethod
    def from_tables(cls, source: TableSource) -> Self:
        company_doc_dfs = (
            read_documents(source, name) for name in ("fact_docs", "submission_docs")
        )
        return cls(source.read("ticker_docs"), *company_doc_dfs)

    @classmethod
    def from_files(cls, spark: SparkSession, input_dir: str) -> Self:
        """Read ``*.json`` files under ``tickers/``, ``facts/`` and ``submissions/``.

        Ticker pages are ordered by the numeric suffix of the file name. Fetches of a company's
        file are ordered by the numeric name of the parent directory, as in
        ``facts/20261120/CIK0000000042.json``. Without a number, modification time is used. Spark
        skips zero-byte files, so they are not reported as rejects.
        """

        def read_json_files(
            doc_type: str, id_column: str, id_pattern: str
        ) -> DataFrame:
            # Unlike the text source, binaryFile never splits a document on line breaks.
            reader = spark.read.format("binaryFile")
            files_df = reader.load(
                f"{input_dir}/{doc_type}",
                recursiveFileLookup=True,
                pathGlobFilter="*.json",
            )
            path_id = F.regexp_extract("path", id_pattern, 1).try_cast("bigint")
            return files_df.select(
                F.coalesce(path_id, F.unix_millis("modificationTime")).alias(id_column),
                F.substring_index("path", "/", -1).alias("file_name"),
                F.col("modificationTime").alias("fetched_at"),
                F.col("content").cast("string").alias("body"),
            )

        return cls(
            read_json_files("tickers", "page_no", r"(\d+)\.json$").drop("file_name"),
            read_json_files("facts", "fetch_id", r"/(\d+)/[^/]+$"),
            read_json_files("submissions", "fetch_id", r"/(\d+)/[^/]+$"),
        )


def read_documents(source: TableSource, table_name: str) -> DataFrame:
    """Read a table of per-company documents, repartitioning if needed to use all cores.

    Spark sizes tasks by bytes on disk, and JSON compresses so well that a table that is expensive
    to parse can end up in a few tasks. A table that already has enough partitions is not shuffled.
    """
    documents_df = source.read(table_name)
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    if 2 * documents_df.rdd.getNumPartitions() > parallelism:
        return documents_df
    return documents_df.repartition(parallelism, "fetch_id")


def parse_bodies(documents_df: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with a parsed ``doc``, null unless the body is one complete JSON object.

    On its own, ``from_json`` returns partial results for truncated input and ignores content
    after the first value. Wrapping the body in an envelope detects both errors in a single
    pass. The ``inline`` generator blocks predicate pushdown, which would parse the JSON twice.
    """
    other_columns = [column for column in documents_df.columns if column != "body"]
    envelope = F.concat(F.lit('{"content":['), "body", F.lit('],"closed":true}'))
    envelope_schema = f"content array<{schema}>, closed boolean, broken string"
    parsed = F.inline(F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON)))
    return documents_df.select(*other_columns, parsed).selectExpr(
        *other_columns,
        "if(closed and broken is null and size(content) = 1, content[0], null) as doc",
    )
