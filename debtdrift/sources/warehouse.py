"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory under ``data/``. A numbered JSON manifest under ``versions/``
then lists the directories of each table, and the highest version is the current snapshot. A job
that stops before writing its manifest changes nothing, and readers never see a partial write.
Nothing is overwritten or deleted; `Warehouse.unused_folders` lists what may be expired.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from debtdrift.errors import MissingTableError, WarehouseBusyError
from debtdrift.operators.merge import latest_per_key, anti_join_batch
from debtdrift.sources.files import HadoopFiles
from debtdrift.sources.settings import create_literal_df
from debtdrift.sources.sizing import scan

# Upserts are stored as delta batches (merge-on-read), so write cost scales with the batch, not the
# table. Deltas are merged into one when too numerous, and compacted into the table when too large.
MAX_WAITING_BATCHES = 8
MAX_WAITING_SHARE = 0.5

RowFilter = Callable[[DataFrame], DataFrame]


class PendingWrite(NamedTuple):
    """A staged write that replaces the table's contents only when ``publish`` is called."""

    rows: DataFrame
    publish: Callable[[], None]


class _TableState(NamedTuple):
    columns: dict[str, str]
    folder: str | None = None
    key: Sequence[str] = ()
    batches: Sequence[str] = ()
    batch_columns: dict[str, str] | None = None
    batch_rows: int = 0


def _column_types(schema: StructType | str) -> dict[str, str]:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {field.name: field.dataType.simpleString() for field in fields}


class Warehouse:
    """A snapshot of the tables under ``root``, taken on open, plus this instance's own writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFiles(spark, self.root)
        self._commit_lock = threading.Lock()
        self._in_transaction = False
        self.version = 0
        self.refresh()

    def refresh(self) -> None:
        """Load the latest snapshot committed by any writer."""
        # Streams create too many versions to list. They are contiguous, so use exponential search.
        stride = 1
        while stride:
            if self.files.exists(self._version_file(self.version + stride)):
                self.version, stride = self.version + stride, stride * 2
            else:
                stride //= 2
        manifest = (
            self.files.read_text(self._version_file(self.version))
            if self.version
            else "{}"
        )
        self._tables = {
            name: _TableState(**fields) for name, fields in json.loads(manifest).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str, row_filter: RowFilter = lambda rows: rows) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        ``row_filter`` is applied before delta batches are merged in, because Spark would not
        push down a filter that is itself a join.
        """
        if name not in self:
            raise MissingTableError(f"no table {name} in {self.root}")
        table = self._tables[name]
        base_df = row_filter(self._scan(table.folder, table.columns))
        if not table.batches:
            return base_df
        changes_df = self._waiting(table)
        unchanged_df = anti_join_batch(base_df, changes_df, table.key, table.batch_rows)
        upserted_df = row_filter(changes_df.where("not _deleted").drop("_deleted"))
        return unchanged_df.unionByName(upserted_df, allowMissingColumns=True)

    def read_unmerged(self, name: str) -> DataFrame:
        """Union the base table and its delta batches without a join, including superseded rows."""
        table = self._tables[name]
        df = self._scan(table.folder, table.columns)
        for batch_dir in table.batches:
            batch_df = (
                self._scan(batch_dir, table.batch_columns)
                .where("not _deleted")
                .drop("_deleted")
            )
            df = df.unionByName(batch_df, allowMissingColumns=True)
        return df

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            self._record(name, _TableState(_column_types(schema)))

    def adopt(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet data as a table, without copying or ever modifying it."""
        data_dir = HadoopFiles(self.spark, path).absolute(path)
        self._record(name, _TableState(_column_types(schema), data_dir))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored table."""
        pending_write = self.draft(name, rows)
        pending_write.publish()
        return pending_write.rows

    def draft(self, name: str, rows: DataFrame) -> PendingWrite:
        """Stage new table contents so they can be validated before publishing."""
        table = _TableState(_column_types(rows.schema), self._write(name, rows))
        return PendingWrite(
            self._scan(table.folder, table.columns), lambda: self._record(name, table)
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        deletes: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by ``key``, and delete the keys in ``deletes``.

        A missing table is created, and new columns are null in existing rows. Returns ``rows``
        read back from storage, so the caller can reuse them without recomputation.
        """
        if name not in self or not self._tables[name].folder:
            return self.replace(name, rows)
        if list(key) != list(self._tables[name].key):
            self.compact(name)
        batch_df = rows.withColumn("_deleted", F.lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*key, F.lit(True).alias("_deleted"))
            batch_df = batch_df.unionByName(tombstones_df, allowMissingColumns=True)
        batch_dir = self._write(name, batch_df)
        written_df = self._scan(batch_dir, _column_types(batch_df.schema))
        if row_count := written_df.count():
            table = self._tables[name]
            updated_table = table._replace(
                key=list(key),
                batches=[*table.batches, batch_dir],
                batch_columns=(table.batch_columns or {})
                | _column_types(batch_df.schema),
                batch_rows=table.batch_rows + row_count,
            )
            self._record(name, updated_table)
            self._limit_waiting(name)
        return written_df.where("not _deleted").drop("_deleted")

    def compact(self, name: str) -> None:
        """Merge delta batches into the base table, so reads need only a plain scan."""
        if self._tables[name].batches:
            self.replace(name, self.read(name))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll them back on failure."""
        if self._in_transaction:
            yield
            return
        snapshot = dict(self._tables)
        self._in_transaction = True
        try:
            yield
            if self._tables != snapshot:
                self._commit(self._tables)
        except BaseException:
            self._tables = snapshot
            raise
        finally:
            self._in_transaction = False

    def unused_folders(self) -> list[str]:
        """List data directories no current table references; safe to expire once no job runs."""
        referenced_dirs = {
            data_dir
            for t in self._tables.values()
            for data_dir in (t.folder, *t.batches)
        }
        dir_names = self.files.names(f"{self.root}/data")
        return [self._locate(name) for name in dir_names if name not in referenced_dirs]

    def _limit_waiting(self, name: str) -> None:
        table = self._tables[name]
        delta_bytes = sum(
            self.files.size(self._locate(batch_dir)) for batch_dir in table.batches
        )
        if delta_bytes > MAX_WAITING_SHARE * self.files.size(
            self._locate(table.folder)
        ):
            self.compact(name)
        elif len(table.batches) > MAX_WAITING_BATCHES:
            self._record(
                name, table._replace(batches=[self._write(name, self._waiting(table))])
            )

    def _waiting(self, table: _TableState) -> DataFrame:
        """Return the latest change for each key across the table's delta batches."""
        batch_dfs = [
            self._scan(batch_dir, table.batch_columns) for batch_dir in table.batches
        ]
        if len(batch_dfs) == 1:
            return batch_dfs[0]
        indexed_dfs = [
            df.withColumn("_batch", F.lit(i)) for i, df in enumerate(batch_dfs)
        ]
        changes_df = reduce(DataFrame.unionByName, indexed_dfs)
        return latest_per_key(changes_df, table.key, ["_batch"]).drop("_batch")

    def _locate(self, data_dir: str) -> str:
        """Resolve a manifest entry to its path.

        Managed data is recorded by name so the warehouse is relocatable; external data by path.
        """
        return data_dir if "/" in data_dir else f"{self.root}/data/{data_dir}"

    def _scan(self, data_dir: str | None, columns: dict[str, str]) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in columns.items()
        )
        if not data_dir:
            return create_literal_df(self.spark, [], schema)
        path = self._locate(data_dir)
        return scan(self.spark, lambda spark: spark.read.schema(schema).parquet(path))

    def _write(self, name: str, rows: DataFrame) -> str:
        data_dir = f"{name}-{uuid.uuid4().hex}"
        rows.write.parquet(self._locate(data_dir))
        return data_dir

    def _record(self, name: str, table: _TableState) -> None:
        with self._commit_lock:
            tables = self._tables | {name: table}
            if not self._in_transaction:
                self._commit(tables)
            self._tables = tables

    def _commit(self, tables: dict[str, _TableState]) -> None:
        manifest = json.dumps(
            {name: table._asdict() for name, table in tables.items()}, indent=1
        )
        if not self.files.create_new(self._version_file(self.version + 1), manifest):
            raise WarehouseBusyError(f"another writer has changed {self.root}")
        self.version += 1

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"
