"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All
but the last preserve the columns of ``docs``. See each operator for its edge-case handling.

When run as a script, it checkpoints each stage's output so that an interrupted run can resume.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from debtdrift.llm.inputs import read_table
from debtdrift.llm.jaccard import drop_near_duplicates
from debtdrift.llm.mixing import plan_mix
from debtdrift.llm.packing import pack_sequences
from debtdrift.llm.pii.tagger import redact, standard_tagger
from debtdrift.llm.queries import rotating_weights, toxicity_model
from debtdrift.llm.stages import run_stages
from debtdrift.llm.tokens import Tokenizer
from debtdrift.llm.toxicity import drop_toxic
from debtdrift.session import build_session
from debtdrift.sources.scratch import materialize_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per exact or near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and text without PII is unchanged."""
    return redact(docs, standard_tagger())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Up- or downsample whole documents to match source weights, dropping those with no words."""
    return plan_mix(docs, rotating_weights).shards().select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeats, and pack them into sequences of the allowed lengths."""
    return pack_sequences(docs, Tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count, size, duration and path."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args(argv)
    stage_results = run_stages(
        spark or build_session(),
        STAGES,
        args.corpus,
        args.output,
        other_inputs=["labels"],
    )
    for stage, rows, size, seconds, path in stage_results:
        print(
            f"{stage:<16}{rows:>15,} rows{size / 1e6:>14,.1f} MB{seconds:>8,.0f} s  {path}"
        )


if __name__ == "__main__":
    main()
