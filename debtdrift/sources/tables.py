"""Read input tables stored as Parquet files or directories named ``<name>.parquet``."""

import re
from functools import cached_property
from typing import NamedTuple, Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from debtdrift.sources.files import HadoopFiles
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.schemas import TABLE_SCHEMAS, column_names
from debtdrift.sources.sizing import scan, scan_stream

RAW_TABLE_NAMES = ("raw_companies", "raw_facts", "raw_filings")
# Limit files per micro-batch so that a stream interrupted during a backlog loses little work.
FILES_PER_BATCH = 2000


class TableSource(Protocol):
    """Interface for reading tables by name: `TableFolder`, `Warehouse` or `RawTables`."""

    def read(self, name: str) -> DataFrame: ...


def read_without_load_metadata(source: TableSource, name: str) -> DataFrame:
    """Read a raw table without the metadata columns used to identify the latest load."""
    return source.read(name).selectExpr(*column_names(TABLE_SCHEMAS[name]))


class RawTables(NamedTuple):
    """The three raw tables from which every model is built."""

    companies: DataFrame
    facts: DataFrame
    filings: DataFrame

    @classmethod
    def of(cls, source: TableSource) -> Self:
        return cls(
            *(read_without_load_metadata(source, name) for name in RAW_TABLE_NAMES)
        )

    def read(self, name: str) -> DataFrame:
        return self.by_name()[name]

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(RAW_TABLE_NAMES, self, strict=True))


class TableFolder:
    """Read-only batch and streaming access to the input tables in ``input_dir``."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return HadoopFiles(self.spark, self.folder).exists(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        path = self.path(name)
        return scan(self.spark, lambda spark: spark.read.schema(schema).parquet(path))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        path = self.path(name)
        if HadoopFiles(self.spark, path).is_file(path):
            # The file stream source accepts a directory or a glob, but not a single file path.
            path = re.sub(r"parquet$", "{parquet}", path)

        def read_stream(spark: SparkSession) -> DataFrame:
            reader = spark.readStream.schema(TABLE_SCHEMAS[name])
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

        return scan_stream(self.spark, read_stream)

    @cached_property
    def rules(self) -> ConceptRules:
        """Rules from the ``concept_rules`` table, or the standard rules if it does not exist."""
        if "concept_rules" not in self:
            return ConceptRules.standard()
        return ConceptRules.from_table(self.read("concept_rules"))
