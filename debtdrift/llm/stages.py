"""Run corpus stages with checkpoints, so an interrupted run resumes where it stopped."""

import json
import time
import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from debtdrift.llm.inputs import read_table
from debtdrift.sources.files import HadoopFiles
from debtdrift.sources.tables import TableFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageManifest(NamedTuple):
    """Row count, output size, duration and Parquet location of a completed stage."""

    stage: str
    rows: int
    bytes: int
    seconds: float
    folder: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    *,
    other_inputs: Sequence[str] = (),
) -> list[StageManifest]:
    """Run the stages on the ``documents`` table, checkpointing each result in ``output_dir``.

    Each stage writes to a new directory and then creates a manifest. A stage is skipped if a
    manifest already exists for the same input, so a rerun executes only the missing stages. Any
    change to the files of ``documents`` or the ``other_inputs`` tables invalidates all stages.
    Code changes are not detected: rename the stage or use a different ``output_dir``.

    Nothing is overwritten or deleted. A directory without a manifest is from an interrupted run.
    """
    fs = HadoopFiles(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    input_key = _fingerprint_input_files(spark, data_dir, ["documents", *other_inputs])
    manifests = []
    for stage_number, (name, stage) in enumerate(stages, start=1):
        prefix = f"{fs.absolute(output_dir)}/{stage_number}-{name}"
        manifest_path = f"{prefix}-{sha256(input_key.encode()).hexdigest()[:16]}.json"
        if not fs.exists(manifest_path):
            stage_dir = f"{prefix}-{uuid.uuid4().hex}"
            start_time = time.monotonic()
            stage(spark, docs, data_dir).write.parquet(stage_dir)
            elapsed = time.monotonic() - start_time
            row_count = spark.read.parquet(stage_dir).count()
            manifest = StageManifest(
                name, row_count, fs.size(stage_dir), round(elapsed, 1), stage_dir
            )
            fs.create_new(manifest_path, json.dumps(manifest._asdict()))
        manifests.append(StageManifest(**json.loads(fs.read_text(manifest_path))))
        input_key = manifests[-1].folder
        docs = spark.read.parquet(input_key)
    return manifests


def _fingerprint_input_files(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Hash the tables' file paths, sizes and modification times without reading file contents."""
    paths = list(map(TableFolder(spark, data_dir).path, set(tables)))
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )
