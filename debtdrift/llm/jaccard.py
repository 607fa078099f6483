"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a MinHash band have their signatures compared incrementally. A
   pair is pruned as soon as it is very unlikely to reach the threshold (Satuluri and
   Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", 2012).
3. The remaining candidate pairs form connected components. Only their documents are read again,
   and the candidate pairs are verified on the full shingle sets.

Pairs are never materialised as rows: LSH buckets and components are processed as `pools`, and a
task emits at most one row per document. In a large pool, documents near the centre (its core) skip
pairwise comparison and are connected through the centre. Because Jaccard distance satisfies the
triangle inequality, all documents within half the maximum distance of the centre are also linked.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.llm import jaccard_tiles as tiles
from debtdrift.llm.inputs import select_id_and_text
from debtdrift.llm.jaccard_tiles import SimilarityConfig
from debtdrift.llm.pools import BlockingConfig, map_tiles
from debtdrift.operators.components import connected_components
from debtdrift.operators.lookup import Lookup
from debtdrift.sources.schemas import column_names
from debtdrift.sources.scratch import materialize_parquet

BLOCK_ROWS = 1024

# Documents with more shingles than this count as more than one row when sizing blocks.
_SHINGLES_PER_ROW = 1000
_TEXT_HASH_SQL = "xxhash64(ifnull(string(text), ''))"


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``doc_id`` with ``class_id`` and ``links``.

    Two documents are linked if their lower-cased word shingle sets meet the similarity threshold
    (by default 0.8 on five-word shingles). ``links`` counts the other linked documents, including
    exact duplicates. Each cluster is a connected component, and ``class_id`` is its smallest id.

    A text shorter than one shingle is linked to texts with the same words, so null and blank texts
    form one cluster. Rows with a null id are skipped. Rows sharing an id count as one document,
    using the text with the lowest hash. Other columns are ignored; empty input gives empty output.
    ``block_rows`` controls task size and does not affect results. ``docs`` is read twice.
    """
    similarity = similarity or SimilarityConfig()
    core_threshold = (1 + similarity.threshold) / 2 + 1e-9
    return _compute_clusters(docs, similarity, core_threshold, block_rows).drop(
        "occurrences"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `cluster_by_jaccard` cluster.

    Ties on id and text are broken arbitrarily. Rows with a null id are not clustered and are all
    kept. Filtering needs no shuffle as long as the ids to drop fit within the broadcast limit.
    """
    similarity = similarity or SimilarityConfig()
    clusters = _compute_clusters(docs, similarity, similarity.threshold, block_rows)
    duplicates = materialize_parquet(
        clusters.where("doc_id != class_id or occurrences > 1").drop("links")
    )
    rows = docs.selectExpr(
        "bigint(doc_id) as doc_id", f"{_TEXT_HASH_SQL} as version", "struct(*) as row"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return Lookup(ids.select("doc_id"), "doc_id").join(
            rows, how, row_id="spark_partition_id()"
        )

    duplicate_id_rows = filter_by_ids(
        duplicates.where("doc_id = class_id"), "left_semi"
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        F.expr("min_by(row, version) as row")
    )
    return (
        filter_by_ids(duplicates, "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _compute_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: float,
    block_rows: int,
) -> DataFrame:
    """Compute clusters and link counts.

    Documents with at least ``core_threshold`` similarity to the same centre are treated as linked.
    ``occurrences`` is the number of input rows with each id.
    """
    texts = select_id_and_text(docs, f"{_TEXT_HASH_SQL} as version").where(
        "doc_id is not null"
    )
    sketches = _group_exact_duplicates(texts, similarity)
    representatives = sketches.where("doc_id = representative")

    candidates = _find_candidate_pairs(
        representatives, similarity, BlockingConfig(block_rows)
    )
    row_weight_sql = f"least(greatest(size / {_SHINGLES_PER_ROW}, 1), {block_rows})"
    weighted_blocking = BlockingConfig(block_rows, row_weight_sql)
    candidate_shingles = _group_candidate_shingles(
        texts, representatives, candidates, similarity, weighted_blocking
    )
    verified = materialize_parquet(
        _verify_candidates(
            candidate_shingles, similarity, core_threshold, weighted_blocking
        )
    )

    clusters = connected_components(verified.selectExpr("root as a", "doc_id as b"))
    link_counts = verified.groupBy(F.expr("doc_id as node")).agg(
        F.expr("sum(links) as links")
    )
    cluster_lookup = Lookup(
        materialize_parquet(clusters.join(link_counts, "node")), "node"
    )
    return cluster_lookup.join(
        sketches, "left", on="representative", row_id="doc_id"
    ).selectExpr(
        "doc_id",
        "ifnull(component, representative) as class_id",
        "copies - 1 + ifnull(links, 0) as links",
        "occurrences",
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, schema: str
) -> DataFrame:
    columns = column_names(schema)
    return texts.mapInArrow(
        lambda batches: tiles.sketch(batches, similarity, columns), schema
    )


def _group_exact_duplicates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sketch each document and add its shingle set's ``representative`` and ``copies`` count."""
    schema = (
        "doc_id long, version long, fingerprint binary, size long, signature binary"
    )
    sketches = materialize_parquet(
        _compute_sketches(texts, similarity, schema)
        .groupBy("doc_id")
        .agg(
            F.expr("min(struct(version, fingerprint, size, signature)) as sketch"),
            F.expr("count(*) as occurrences"),
        )
        .select("doc_id", "sketch.*", "occurrences")
    )
    fingerprint_groups = sketches.groupBy("fingerprint").agg(
        F.expr("min(doc_id) as representative"), F.expr("count(*) as copies")
    )
    duplicate_lookup = Lookup(
        materialize_parquet(fingerprint_groups.where("copies > 1")), "fingerprint"
    )
    with_representatives = (
        duplicate_lookup.join(sketches, "left", row_id="doc_id")
        .withColumn("representative", F.coalesce("representative", "doc_id"))
        .fillna({"copies": 1})
    )
    return (
        with_representatives
        if duplicate_lookup.is_small
        else materialize_parquet(with_representatives)
    )


def _find_candidate_pairs(
    representatives: DataFrame, similarity: SimilarityConfig, blocking: BlockingConfig
) -> DataFrame:
    """Return edges ``(a, b)`` that connect every pair that shares a band and survives pruning."""
    buckets, cores = blocking.split_cores(
        _find_shared_buckets(representatives, similarity, blocking),
        tiles.most_typical,
        partial(tiles.plausible_pairs, similarity=similarity),
    )
    connect_tile = partial(tiles.connect_candidates, similarity=similarity)
    core_edges = _count_core_links(cores).select("root", "doc_id")
    return map_tiles(buckets, connect_tile, "a long, b long").union(core_edges)


def _find_shared_buckets(
    representatives: DataFrame, similarity: SimilarityConfig, blocking: BlockingConfig
) -> DataFrame:
    """Return signatures in LSH buckets with multiple members, deduplicating identical buckets."""
    band_width = similarity.band_rows
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_width + 1, band_width)
        )
        for band in range(similarity.bands)
    ]
    entries = representatives.select(
        "doc_id", F.explode(F.array(*band_keys)).alias("pool")
    )
    members = (
        blocking.deal(entries)
        .selectExpr("*", "count(*) over (partition by pool, block) as entries")
        .where("entries > 1 or blocks > 1")
        .groupBy("pool", "block", "blocks")
        .agg(F.expr("sort_array(collect_list(doc_id)) as ids"))
        .withColumn("pool", F.expr("if(blocks = 1, xxhash64(ids), pool)"))
        .distinct()
        .selectExpr("pool", "block", "blocks", "explode(ids) as doc_id")
    )
    return members.join(
        representatives.select("doc_id", "copies", "size", "signature"), "doc_id"
    )


def _group_candidate_shingles(
    texts: DataFrame,
    representatives: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
) -> DataFrame:
    """Compute shingles for the documents in ``candidates``, grouped by connected component."""
    components = connected_components(candidates).selectExpr(
        "node as doc_id", "component as pool"
    )
    doc_metadata = representatives.selectExpr(
        "doc_id", "version as chosen", "size", "copies"
    )
    members = blocking.deal(
        materialize_parquet(components.join(doc_metadata, "doc_id"))
    )
    candidate_texts = Lookup(members.drop("size"), "doc_id").join(
        texts, "inner", row_id="version"
    )
    return _compute_sketches(
        candidate_texts.where("version = chosen").dropDuplicates(["doc_id"]),
        similarity,
        "pool long, block long, blocks long, doc_id long, copies long, size long, "
        "signature binary, shingles array<long>",
    )


def _verify_candidates(
    candidate_shingles: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: float,
    blocking: BlockingConfig,
) -> DataFrame:
    """Return verified ``doc_id`` to ``root`` edges with partial ``links`` counts to sum per id."""
    find_core_pairs = partial(tiles.similar_pairs, threshold=core_threshold)
    candidate_shingles, cores = blocking.split_cores(
        candidate_shingles, tiles.most_typical, find_core_pairs
    )
    count_tile_links = partial(tiles.count_links, similarity=similarity)
    tile_links = map_tiles(
        candidate_shingles, count_tile_links, "doc_id long, root long, links long"
    )
    return tile_links.union(_count_core_links(cores))


def _count_core_links(cores: DataFrame) -> DataFrame:
    """Count each member's ``links`` to the rest of its core; ``root`` is the core's smallest id."""
    totals = cores.groupBy("pool").agg(
        F.expr("min(doc_id) as root"), F.expr("sum(copies) as total")
    )
    joined = Lookup(totals, "pool").join(cores, "inner", row_id="doc_id")
    return joined.selectExpr("doc_id", "root", "total - copies as links")
