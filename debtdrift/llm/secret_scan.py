"""Secret scanning: permissive regexes find candidates and a random forest filters false positives."""

from collections.abc import Iterable, Iterator, Set
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from debtdrift.llm.inputs import select_id_and_text
from debtdrift.llm.secret_candidates import describe, find_candidates
from debtdrift.llm.words import rebatch_by_text_size
from debtdrift.sources.scratch import materialize

_PATH_SQL = "ifnull(string(path), '') as path"
_CANDIDATES_SCHEMA = "doc_id long, start long, end long, rule string, hint string, features array<double>"


class SecretFilter(NamedTuple):
    """A random forest and its feature dictionary. If ``forest`` is None, all candidates are kept."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]


def fit_secret_filter(
    findings: DataFrame,
    dictionary: Set[str],
    *,
    max_rows: int = 100_000,
    trees: int = 50,
    depth: int = 10,
    seed: int = 0,
) -> SecretFilter:
    """Train a false-positive filter on reviewed ``findings(text, path, start, end, is_secret)``.

    ``text`` only needs to contain the finding's line. ``dictionary`` holds common lowercase words.
    At most ``max_rows`` findings are sampled by hash. Findings with a null label or an empty or
    out-of-bounds span are ignored. Unless both classes are present, no model is trained and the
    filter keeps every candidate, which can be used to collect initial findings for review.
    """
    dictionary = frozenset(dictionary)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns("label").to_pylist()
            features = [describe(**row, dictionary=dictionary) for row in rows]
            yield pa.record_batch({"label": batch["label"], "features": features})

    valid_df = findings.selectExpr(
        "text", _PATH_SQL, "start", "end", "double(boolean(is_secret)) as label"
    ).where("label is not null and 0 <= start and start < end and end <= length(text)")
    train_df = materialize(
        valid_df.orderBy(F.xxhash64(*valid_df.columns))
        .limit(max_rows)
        .mapInArrow(extract_features, "label double, features array<double>")
        .withColumn("features", array_to_vector("features"))
    )
    if train_df.select("label").distinct().count() < 2:
        return SecretFilter(None, dictionary)
    classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return SecretFilter(classifier.fit(train_df), dictionary)


def scan_secrets(
    docs: DataFrame, secret_filter: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Return every candidate in ``docs(doc_id, text, path)`` with its ``score`` and ``is_secret``.

    ``start`` and ``end`` are code point offsets, and ``rule`` is the matching pattern's name. The
    output never contains a full credential: ``hint`` is a prefix of at most four characters and
    at most a quarter of its length.

    Null and empty texts have no candidates, and a null path is treated as empty. Null IDs and
    duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    No shuffle is required.
    """
    forest, dictionary = secret_filter
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATES_SCHEMA))

    def extract_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            doc_ids, paths = batch["doc_id"].to_pylist(), batch["path"].to_pylist()
            candidate_rows = [
                {
                    "doc_id": doc_ids[row],
                    "start": start,
                    "end": end,
                    "rule": rule,
                    "hint": text[start : start + min((end - start) // 4, 4)],
                    "features": describe(text, start, end, paths[row], dictionary),
                }
                for row, text, rule, start, end in find_candidates(batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(candidate_rows, schema)

    candidates = select_id_and_text(docs, _PATH_SQL).mapInArrow(
        extract_candidates, _CANDIDATES_SCHEMA
    )
    score = F.lit(1.0)
    if forest:
        features_df = candidates.withColumn("features", array_to_vector("features"))
        candidates = forest.transform(features_df)
        score = vector_to_array("probability")[1]
    scored_df = candidates.select(
        "doc_id", "start", "end", "rule", "hint", score.alias("score")
    )
    return scored_df.withColumn("is_secret", F.col("score") >= threshold)
