"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from debtdrift.sources.files import HadoopFiles
from debtdrift.sources.sizing import scan, scale_shuffle_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    Only a local session may have no checkpoint directory, in which case a temporary one is used.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="debtdrift-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    parent_dir = ensure_checkpoint_dir(spark)
    return HadoopFiles(spark, parent_dir).temporary_folder(parent_dir, prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, for large results whose consumers read subsets."""
    return _materialize_for_session(df.sparkSession, df)


def materialize_parquet_auto_partitioned(df: DataFrame) -> DataFrame:
    """Like `materialize_parquet`, but scale the shuffle partition count to the input size."""
    return _materialize_for_session(df.sparkSession, scale_shuffle_partitions(df))


def compute_in_bounded_tasks(df: DataFrame, copies: int = 1) -> DataFrame:
    """Scale shuffle partitions to the input size and return the result in the original session.

    The DataFrame stays lazy if the session has enough partitions, and is materialized otherwise.
    """
    scaled_df = scale_shuffle_partitions(df, copies=copies)
    return (
        df if scaled_df is df else _materialize_for_session(df.sparkSession, scaled_df)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _materialize_for_session(target_session: SparkSession, df: DataFrame) -> DataFrame:
    path = f"{create_scratch_dir(target_session, 'work')}/rows"
    df.write.parquet(path)
    return scan(
        target_session, lambda spark: spark.read.schema(df.schema).parquet(path)
    )
