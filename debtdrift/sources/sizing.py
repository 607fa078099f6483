"""Scale scan and shuffle partition counts to the input size.

Spark sizes tasks by compressed bytes. Facts compress so well that a default-sized task would sort
and group gigabytes of data. Small inputs keep Spark's default partitioning.
"""

import math
import uuid
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtdrift.limits import SORT_ROWS_PER_TASK, STORED_BYTES_PER_TASK
from debtdrift.sources.files import HadoopFiles

# Each size lookup is a file system request, so long file lists are estimated from a sample.
_MAX_MEASURED_FILES = 32
_MAX_FILES_PER_TASK = 16
_BUCKETS_PER_TASK = 64
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def scan(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files with ``read_fn``, splitting the scan into partitions of bounded size."""
    df = read_fn(spark)
    num_tasks = _estimate_task_count(df)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return df
    return _read_with_settings(
        spark, read_fn, {"spark.sql.files.minPartitionNum": str(num_tasks)}
    )


def scan_stream(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read a file stream in partitions of bounded size, regardless of micro-batch size."""
    max_partition_bytes = STORED_BYTES_PER_TASK.of(spark)
    settings = {
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.files.openCostInBytes": str(
            max_partition_bytes // _MAX_FILES_PER_TASK
        ),
    }
    return _read_with_settings(spark, read_fn, settings)


def spread(
    rows: DataFrame, *key: str, copies: int = 1, row_count: int = 0
) -> DataFrame:
    """Repartition by ``key`` into partitions of bounded size, based on the input file sizes.

    ``copies`` is the row fan-out factor of downstream steps. A large input gets at least the
    session's shuffle partition count, so a later join on the key can reuse the partitioning.
    Passing the files' ``row_count``, if known, bounds task size regardless of compression ratio.
    """
    spark = rows.sparkSession
    tasks_by_row_count = math.ceil(copies * row_count / SORT_ROWS_PER_TASK.of(spark))
    num_tasks = max(_estimate_task_count(rows, copies), tasks_by_row_count)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*key)
    return rows.repartition(
        max(num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))), *key
    )


def is_evenly_distributed(rows: DataFrame, *key: str) -> bool:
    """Check conservatively for key skew: True guarantees no key exceeds the per-task row limit.

    Only counts per hash bucket are shuffled.
    """
    bucket = F.pmod(
        F.xxhash64(*key), F.lit(_BUCKETS_PER_TASK * max(_estimate_task_count(rows), 1))
    )
    counts_df = rows.groupBy(bucket).count()
    return counts_df.where(
        F.col("count") > SORT_ROWS_PER_TASK.of(rows.sparkSession)
    ).isEmpty()


def scale_shuffle_partitions(
    rows: DataFrame, *cached_dfs: DataFrame, copies: int = 1
) -> DataFrame:
    """Prepare a DataFrame for writing, with enough shuffle partitions to bound task size.

    Unlike `spread`, this allows partial aggregation before the shuffle. If the session has too few
    shuffle partitions, the result belongs to a new session, so do not register it as a temp view.
    ``cached_dfs`` are cached inputs, whose files no longer appear in ``rows.inputFiles()``.
    """
    spark = rows.sparkSession
    num_tasks = sum(_estimate_task_count(df, copies) for df in (rows, *cached_dfs))
    if num_tasks <= int(
        spark.conf.get(_AQE_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    ):
        return rows
    settings = {
        _SHUFFLE_PARTITIONS_CONF: str(num_tasks),
        _AQE_INITIAL_PARTITIONS_CONF: str(num_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            STORED_BYTES_PER_TASK.of(spark)
        ),
    }
    return _move_to_session(_new_session_with_settings(spark, settings), rows)


def _estimate_task_count(rows: DataFrame, copies: int = 1) -> int:
    spark = rows.sparkSession
    paths = sorted(unquote(uri) for uri in rows.inputFiles())
    if not paths:
        return 0
    sampled_paths = paths[:: math.ceil(len(paths) / _MAX_MEASURED_FILES)]
    mean_size = sum(
        HadoopFiles(spark, path).size(path) for path in sampled_paths
    ) / len(sampled_paths)
    return math.ceil(copies * len(paths) * mean_size / STORED_BYTES_PER_TASK.of(spark))


def _read_with_settings(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    settings: Mapping[str, str],
) -> DataFrame:
    """Read files with config overrides, leaving the caller's session unchanged.

    File splits follow the config of the session that opened the files, whichever runs the query.
    """
    return _move_to_session(spark, read_fn(_new_session_with_settings(spark, settings)))


def _new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        is_modifiable = not name.startswith("spark.") or session.conf.isModifiable(name)
        if is_modifiable and inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def _move_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        rows.sparkSession.catalog.dropGlobalTempView(view_name)
