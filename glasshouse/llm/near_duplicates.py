"""Near-duplicate document clustering, using Order MinHash for candidates and banded alignment for verification.

Two texts are near duplicates if their shingle sequences have a high edit similarity, defined as
1 - edit distance / length of the longer sequence. A cluster (`class_id`) is a connected component of such pairs.

Documents with the same sketch key form a bucket. Every bucket is fully resolved without an all-pairs
comparison, even if it holds a million edited copies of a page or a million pages with the same footer:

1. Exact duplicates are excluded up front.
2. Each member is aligned with its bucket's leader (the most central member), which connects nearly all clusters.
3. Only members that are still in different clusters are then compared. In a large bucket they must also
   share one of their rarest shingles (prefix filtering), as any two near duplicates do. Tasks prefilter
   the remaining pairs using a parity sketch of each text's shingles, and only pairs that pass are aligned.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasshouse.llm.order_minhash import OrderMinHash, hash_with_occurrence_index
from glasshouse.llm.shingle_similarity import (
    are_similar,
    max_allowed_edits,
    parity_sketch,
    plausible_pairs,
)
from glasshouse.llm.tasks import (
    Columns,
    dropping_shuffle_files,
    select_id_and_text,
    map_chunks,
    text_bytes,
)
from glasshouse.llm.tiles import compare_tiles
from glasshouse.operators.graphs import connected_components, build_star_edges
from glasshouse.operators.latest import latest_per_key, top_n_per_key
from glasshouse.operators.lookup import join_lookup
from glasshouse.scratch import materialize, materialize_all, short_lived

# Buckets with more members than this are prefix filtered. This affects only the plan, not the results.
CROWD = 16

# Approximate number of shingles per tile. Buckets are prefiltered two tiles at a time.
TILE_SHINGLES = 4_000_000


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return one row per document with its `doc_id` and `class_id`, the lowest id in its near-duplicate cluster.

    Case and ASCII punctuation are ignored. Texts without words are duplicates only if they are equal,
    and null is treated as empty. Rows with a null id are skipped. Rows that share an id are deduplicated,
    keeping the text with the highest hash. Long texts are aligned without truncation, other columns
    are ignored, and an empty corpus returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = (
        select_id_and_text(documents)
        .filter(F.isnotnull("doc_id"))
        .withColumn("version", F.xxhash64("text"))
    )
    with dropping_shuffle_files(
        documents.sparkSession
    ), short_lived() as persist_result:
        sketches = materialize(
            latest_per_key(_compute_sketches(texts, sketcher), ["doc_id"], ["version"])
        )
        members = _bucket_members(
            top_n_per_key(sketches, ["digest"], [F.col("doc_id")], 1, "rank")
        )
        candidate_texts = texts.join(
            members.select("doc_id").distinct().hint("shuffle_hash"),
            "doc_id",
            "left_semi",
        )
        exact_duplicates, member_texts = materialize_all(
            build_star_edges(
                sketches.select(
                    F.col("digest").alias("key"), F.col("doc_id").alias("node")
                )
            ),
            latest_per_key(candidate_texts, ["doc_id"], ["version"]).select(
                "doc_id", "text"
            ),
        )
        non_leaders = members.filter(F.col("doc_id") != F.col("leader"))
        leader_pairs = non_leaders.select(
            "doc_id", F.col("leader").alias("other_id")
        ).distinct()
        initial_clusters = connected_components(
            _verify_pairs(leader_pairs, member_texts, threshold, sketcher)
        )

        non_leaders = _remap_ids(
            non_leaders.withColumn("class_id", F.col("doc_id")),
            "class_id",
            initial_clusters,
        )
        candidate_pairs = _find_candidate_pairs(
            non_leaders, member_texts, threshold, sketcher
        ).subtract(leader_pairs)
        edges = materialize(
            _verify_pairs(candidate_pairs, member_texts, threshold, sketcher)
        )
        merged_clusters = connected_components(
            _remap_ids(
                _remap_ids(edges, "node", initial_clusters), "other", initial_clusters
            )
        )

        clusters = sketches.select("doc_id", F.col("doc_id").alias("class_id"))
        for id_mapping in (exact_duplicates, initial_clusters, merged_clusters):
            clusters = _remap_ids(clusters, "class_id", id_mapping)
        return persist_result(clusters)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, with all its columns. Rows with a null id are always kept."""
    clusters = cluster_near_duplicates(documents, threshold, sketcher)
    canonical_ids = clusters.filter(F.col("doc_id") == F.col("class_id")).select(
        "doc_id"
    )
    versioned = documents.select(
        "doc_id", F.xxhash64(text_bytes()).alias("version"), F.struct("*").alias("row")
    )
    deduplicated = latest_per_key(versioned, ["doc_id"], ["version"]).join(
        canonical_ids.hint("merge"), "doc_id", "left_semi"
    )
    return deduplicated.select("row.*").union(documents.filter(F.isnull("doc_id")))


def _compute_sketches(texts: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        contents = batch["text"].to_pylist()
        shingles = sketcher.shingles(contents)
        digests = [
            xxhash.xxh3_128_digest(shingles[row].tobytes() or text)
            for row, text in enumerate(contents)
        ]
        return (
            batch["doc_id"],
            batch["version"],
            digests,
            shingles.lengths,
            sketcher.keys(shingles).to_arrow(),
        )

    return map_chunks(
        texts,
        sketch_batch,
        "doc_id long, version long, digest binary, length long, keys array<long>",
    )


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return the members (bucket, doc_id, length, leader) of all buckets with more than one document.

    The leader is the member with the most collisions with other documents across all its sketches. In a
    group of edited copies this is the original, and it is usually the same document in all their buckets.
    """
    entries = unique_docs.select("doc_id", "length", F.explode("keys").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = join_lookup(
        entries,
        shared_buckets,
        ["bucket"],
        "inner",
        spread_by=["doc_id"],
        counted_in="size",
    )
    members = materialize(
        members.withColumn(
            "agreements", F.sum(F.col("size") - 1).over(Window.partitionBy("doc_id"))
        )
    )
    most_central = F.max_by("doc_id", F.struct("agreements", "doc_id"))
    leaders = members.groupBy("bucket", "size").agg(most_central.alias("leader"))
    members = members.select("bucket", "doc_id", "length")
    return materialize(
        join_lookup(
            members, leaders, ["bucket"], spread_by=["doc_id"], counted_in="size"
        ).drop("size")
    )


def _find_candidate_pairs(
    non_leaders: DataFrame, texts: DataFrame, threshold: float, sketcher: OrderMinHash
) -> DataFrame:
    """Return candidates (doc_id, other_id) that include every cross-cluster near-duplicate pair within a bucket."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        shingles = hash_with_occurrence_index(
            sketcher.shingles(batch["text"].to_pylist())
        )
        bits = [parity_sketch(shingles[row]) for row in range(len(shingles))]
        return (
            batch["doc_id"],
            batch["class_id"],
            batch["is_crowded"],
            shingles.lengths,
            shingles.to_arrow(),
            bits,
        )

    mixed_members = _filter_mixed_buckets(non_leaders)
    candidate_docs = mixed_members.groupBy("doc_id", "class_id").agg(
        (F.max("size") > CROWD).alias("is_crowded")
    )
    schema = "doc_id long, class_id long, is_crowded boolean, length long, shingles array<long>, bits binary"
    features = materialize(
        map_chunks(
            texts.join(candidate_docs.hint("shuffle_hash"), "doc_id"),
            extract_features,
            schema,
        )
    )
    rebucketed = _filter_mixed_buckets(
        _rebucket_by_rarest_shingles(features.filter("is_crowded"), threshold)
    )
    members = mixed_members.filter(F.col("size") <= CROWD).unionByName(rebucketed)

    # Assign each bucket's largest cluster to the last tiles, which need not be compared with each other.
    in_largest = F.col("class_id") == F.col("largest_class")
    doc_hash = F.xxhash64("doc_id")
    first_tiles = F.col("first_tiles")
    last_tiles = F.col("last_tiles")
    tiled = members.join(
        features.select("doc_id", "bits").hint("merge"), "doc_id"
    ).select(
        "bucket",
        F.when(in_largest, first_tiles + F.pmod(doc_hash, last_tiles))
        .otherwise(F.pmod(doc_hash, first_tiles))
        .alias("tile"),
        F.when(in_largest, first_tiles)
        .otherwise(first_tiles + last_tiles)
        .alias("tiles_to_meet"),
        "doc_id",
        "class_id",
        "length",
        "bits",
    )
    return compare_tiles(
        tiled,
        partial(plausible_pairs, threshold=threshold),
        "doc_id long, other_id long",
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple clusters, adding the bucket's size, largest cluster and tile counts."""
    members = materialize(members.select("bucket", "doc_id", "class_id", "length"))
    shingles_in_largest = F.max("shingles")
    shingles_in_others = F.sum("shingles") - F.max("shingles")
    bucket_stats = (
        members.groupBy("bucket", "class_id")
        .agg(F.count("*").alias("texts"), F.sum("length").alias("shingles"))
        .groupBy("bucket")
        .agg(
            F.sum("texts").alias("size"),
            F.max_by("class_id", F.struct("shingles", "class_id")).alias(
                "largest_class"
            ),
            F.ceil(shingles_in_others / TILE_SHINGLES).alias("first_tiles"),
            F.ceil(shingles_in_largest / TILE_SHINGLES).alias("last_tiles"),
        )
        .filter(F.col("first_tiles") > 0)
    )
    return materialize(
        join_lookup(members, bucket_stats, ["bucket"], "inner", spread_by=["doc_id"])
    )


def _rebucket_by_rarest_shingles(features: DataFrame, threshold: float) -> DataFrame:
    """Rebucket by shingle using prefix filtering, so near duplicates in different clusters still share a bucket.

    If at most k edits are allowed, two near duplicates must share one of their k + 1 rarest shingles.
    Shingles that occur in only one cluster rank as rarest and need no bucket. A text that merely shares
    a passage with the others is therefore not assigned to any bucket.
    """
    entries = features.select(
        "doc_id", "class_id", "length", F.explode("shingles").alias("bucket")
    )
    shingle_counts = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("texts"),
            (F.min("class_id") != F.max("class_id")).alias("is_shared"),
        )
        .filter(F.col("texts") > 1)
    )
    with_counts = join_lookup(
        entries,
        shingle_counts,
        ["bucket"],
        "inner",
        spread_by=["doc_id"],
        counted_in="texts",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("texts"), "bucket")
    ranked = with_counts.filter("is_shared").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return ranked.filter(
        F.col("rank")
        >= F.col("length") - F.floor(max_allowed_edits(F.col("length"), threshold))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, sketcher: OrderMinHash
) -> DataFrame:
    """Filter `pairs` (doc_id, other_id) to near duplicates and return them as edges (node, other)."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        left, right = (
            sketcher.shingles(batch[name].to_pylist())
            for name in ("text", "other_text")
        )
        matches = batch.filter(
            [are_similar(left[row], right[row], threshold) for row in range(len(left))]
        )
        return matches["doc_id"], matches["other_id"]

    other_texts = texts.toDF("other_id", "other_text")
    with_other_text = join_lookup(
        materialize(pairs),
        other_texts,
        ["other_id"],
        "inner",
        spread_by=["doc_id"],
        stored=True,
    )
    return map_chunks(
        with_other_text.join(texts.hint("merge"), "doc_id"),
        verify_batch,
        "node long, other long",
    )


def _remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace the ids in `column` using `id_mapping` (old id, new id). Unmapped ids are left unchanged."""
    joined = join_lookup(
        df,
        id_mapping.toDF(column, "new_id"),
        [column],
        spread_by=df.columns,
        stored=True,
    )
    return joined.withColumn(column, F.coalesce("new_id", column)).select(df.columns)
