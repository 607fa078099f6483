"""Predefined queries over a directory of corpus tables, each taking ``(spark, data_dir)``."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtdrift.llm import toxicity
from debtdrift.llm.inputs import read_table
from debtdrift.llm.jaccard import cluster_by_jaccard
from debtdrift.llm.licenses import scan_licenses
from debtdrift.llm.mixing import Weights, plan_mix
from debtdrift.llm.neighbours import nearest_neighbours
from debtdrift.llm.packing import pack_sequences
from debtdrift.llm.pii.patterns import PATTERN_KINDS
from debtdrift.llm.pii.tagger import find_pii_spans, standard_tagger
from debtdrift.llm.tokens import Tokenizer
from debtdrift.llm.top_k import exact_top_k

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"

TOP_INNER_PRODUCTS_SQL = """
with whole as (
    select vec_id, [floor(64 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scored as (
    select
        query.vec_id as query_id, candidate.vec_id,
        list_inner_product(query.vector, candidate.vector)::bigint as score
    from whole query join whole candidate on query.vec_id != candidate.vec_id
    where query.vec_id % 20 = 0
)
select
    query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id, score
from scored
qualify rank <= 20
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 512 to 8,192 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"), Tokenizer())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern spans, plus all PII spans as a string."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = docs.select(
        "doc_id", find_pii_spans(standard_tagger(), F.col("text")).alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("found")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), rotating_weights).usage()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, with inputs quantized to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors.where("vec_id % 20 = 0"), vectors, 20, scale=64)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours by cosine similarity for every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, 5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity.toxicity_score(toxicity_model(spark, data_dir), F.col("text"))
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id", F.expr(HOLDOUT_CONDITION).alias("held_out"), score.alias("score")
        )
        .withColumn(
            "predicted", (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int")
        )
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labels in ``data_dir``, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"not ({HOLDOUT_CONDITION})")
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def rotating_weights(sources: list[str | None]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))
