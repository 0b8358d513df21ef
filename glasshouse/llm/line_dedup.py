"""Remove exact and near-duplicate lines across a corpus.

Lines are ordered by document id, then line number. Exact duplicates are identified by a 128-bit digest.
Near-duplicate candidates come from a join on the `line_segments` keys that shuffles no text. Only lines
that share a key are fetched and compared, using banded bit-parallel edit distance.

Templated lines, such as log messages, all share the segments of their fixed text. These oversized buckets
are re-segmented where their lines differ and joined again to avoid an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.arrays import chunk_by_size, find_run_starts
from glasshouse.llm.line_screen import find_first_similar_lines
from glasshouse.llm.line_segments import (
    EditLimit,
    SegmentHasher,
    generate_probes,
    choose_selective_cuts,
)
from glasshouse.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    rows_to_columns,
    as_rows,
    dropping_shuffle_files,
    select_id_and_text,
    iter_chunks,
    map_partitions,
    map_chunks,
)
from glasshouse.llm.tiles import compare_tiles
from glasshouse.llm.words import decoded
from glasshouse.operators.latest import top_n_per_key
from glasshouse.operators.lookup import join_lookup
from glasshouse.scratch import materialize, short_lived

# Approximate number of lines whose keys are joined in one task.
LINES_PER_SHARD = 200_000

# Approximate tile size in lines or bytes. Lines that share a key are compared one pair of tiles at a time.
TILE_LINES = 20_000
TILE_BYTES = 8 * 2**20

# Keys are sorted and emitted per packet of this much text. A key is hot if its count in a packet exceeds the threshold.
_PACKET_BYTES = 8 * 2**20
_HOT_KEY_THRESHOLD = 8

# When more than CROWD lines share a segment, they are re-segmented based on a sample.
# Both settings affect only the execution plan, not which duplicates are found.
CROWD = 5_000
_SAMPLE_LINES = 64

# Matches the seed of Spark's xxhash64, so Python and Spark compute the same digest for a line.
_SPARK_HASH_SEED = 42

_ENTRY_DTYPE = np.dtype(
    [("key", "<i8"), ("digest", "<i8"), ("is_segment", "?"), ("is_hot", "?")]
)


def find_duplicate_lines(
    documents: DataFrame, limit: EditLimit = EditLimit()
) -> DataFrame:
    """Return each duplicate line as doc_id, line_no (zero-based), digest, exact and its `earlier` match.

    An `exact` duplicate points to the first identical line. A near-duplicate points to the first line within
    the edit limit, even if that line is itself a duplicate. Edit distance is measured in characters, and lines
    are split on line feeds. Blank lines, null text and rows with a null id are ignored. Identical input rows
    are not treated as duplicates of each other.
    """
    texts = select_id_and_text(documents).filter(F.isnotnull("doc_id"))
    location = F.struct("doc_id", "line_no")
    digest_cols = ["digest", "check"]
    with dropping_shuffle_files(documents.sparkSession), short_lived() as keep_result:
        schema = (
            "doc_id long, line_no int, start int, size int, digest long, check long"
        )
        lines = materialize(map_chunks(texts, _locate_lines, schema))
        distinct_lines = materialize(
            lines.groupBy(*digest_cols)
            .agg(
                F.min(F.struct("doc_id", "line_no", "start", "size")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select(*digest_cols, "first.*", "copies")
        )
        originals = distinct_lines.filter(F.col("copies") > 1).select(
            *digest_cols, "copies", location.alias("earlier")
        )
        exact_dups = join_lookup(
            lines,
            originals,
            digest_cols,
            "inner",
            spread_by=["doc_id", "line_no"],
            counted_in="copies",
        )
        exact_dups = exact_dups.filter(location != F.col("earlier")).select(
            "doc_id", "line_no", "digest", "earlier"
        )

        n_shards = max(
            lines.count() // LINES_PER_SHARD,
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        similar_pairs = _verify_candidates(
            _find_candidates(texts, distinct_lines, limit, n_shards), limit
        )
        near_dups = similar_pairs.groupBy("doc_id", "line_no", "digest").agg(
            F.min("earlier").alias("earlier")
        )
        duplicates = (
            exact_dups.distinct()
            .withColumn("exact", F.lit(True))
            .unionByName(near_dups.withColumn("exact", F.lit(False)))
        )
        return keep_result(
            duplicates.select("doc_id", "line_no", "digest", "exact", "earlier")
        )


def drop_duplicate_lines(
    documents: DataFrame, limit: EditLimit = EditLimit()
) -> DataFrame:
    """Return doc_id, n_lines, the removal counts `n_exact` and `n_near`, and the deduplicated text for every row.

    See `find_duplicate_lines` for which lines are removed. Null text stays null and has zero lines; empty text
    has one. Lines are compared in full regardless of length. Other columns are ignored, and an empty corpus
    returns no rows.
    """

    def deduplicate_document(
        doc_id: int | None, text: bytes | None, duplicates: list[dict] | None
    ) -> tuple:
        if text is None:
            return doc_id, 0, 0, 0, None
        if not duplicates:
            return doc_id, text.count(b"\n") + 1, 0, 0, text
        lines = dict(enumerate(text.split(b"\n")))
        # Rows can share an id, so use the digest to select the duplicates that belong to this row.
        row_dups = [
            dup
            for dup in duplicates
            if _hash_line(lines.get(dup["line_no"], b"")) == dup["digest"]
        ]
        removed = {dup["line_no"]: dup["exact"] for dup in row_dups}
        n_exact = sum(removed.values())
        deduped_text = b"\n".join(
            line for line_no, line in lines.items() if line_no not in removed
        )
        return doc_id, len(lines), n_exact, len(removed) - n_exact, deduped_text

    duplicates = find_duplicate_lines(documents, limit)
    dups_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("line_no", "digest", "exact")).alias("repeats")
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    return map_chunks(
        texts.join(dups_by_doc.hint("shuffle_hash"), "doc_id", "left"),
        lambda batch: rows_to_columns(
            deduplicate_document(*row) for row in as_rows(batch)
        ),
        "doc_id long, n_lines long, n_exact long, n_near long, text binary",
    ).withColumn("text", F.col("text").cast("string"))


def _hash_line(line: bytes, seed: int = _SPARK_HASH_SEED) -> int:
    return int.from_bytes(xxhash.xxh64_digest(line, seed), signed=True)


def _locate_lines(batch: pa.RecordBatch) -> Columns:
    rows = []
    for doc_id, text in as_rows(batch):
        start = 0
        for line_no, line in enumerate(text.split(b"\n")):
            if line.strip():
                rows.append(
                    (
                        doc_id,
                        line_no,
                        start,
                        len(line),
                        _hash_line(line),
                        _hash_line(line, 0),
                    )
                )
            start += len(line) + 1
    return rows_to_columns(rows)


def _find_candidates(
    texts: DataFrame, distinct_lines: DataFrame, limit: EditLimit, n_shards: int
) -> DataFrame:
    """Return the first location and the text of each line that shares a key, with one row per key (bucket)."""

    def explode_buckets(lines: DataFrame) -> DataFrame:
        return lines.select("doc_id", "line_no", "digest", F.inline("buckets"), "line")

    shared_keys = _find_shared_keys(
        texts, partial(_build_key_entries, keys_of=SegmentHasher(limit)), n_shards
    )
    fetched = materialize(
        texts.join(
            _assign_buckets(distinct_lines.drop("check", "copies"), shared_keys).hint(
                "shuffle_hash"
            ),
            "doc_id",
        )
        .select(
            "doc_id",
            "line_no",
            "digest",
            "buckets",
            F.substring("text", F.col("start") + 1, "size").alias("line"),
        )
        .filter(F.xxhash64("line") == F.col("digest"))
        .dropDuplicates(["doc_id", "line_no", "digest"])
    )
    candidates = explode_buckets(fetched).filter("NOT is_crowded")
    oversized = explode_buckets(fetched).filter("is_crowded")
    if not oversized.isEmpty():
        shared_keys = _find_shared_keys(
            _with_refined_cuts(oversized, limit), _build_refined_entries, n_shards
        )
        rebucketed = _assign_buckets(
            fetched.select("digest", F.length("line").alias("size")), shared_keys
        )
        candidates = candidates.union(
            explode_buckets(
                fetched.drop("buckets").join(rebucketed.hint("merge"), "digest")
            )
        )
    return candidates.drop("is_crowded")


def _build_key_entries(packet: pa.RecordBatch, keys_of: SegmentHasher) -> np.ndarray:
    lines = list(
        {
            line
            for text in packet["text"].to_pylist()
            for line in text.split(b"\n")
            if line.strip()
        }
    )
    digests = np.array([_hash_line(line) for line in lines], np.int64)
    parts = [np.empty(0, _ENTRY_DTYPE)]
    for chunk in chunk_by_size([len(line) for line in lines], CHUNK_BYTES):
        line_indices, keys, is_segment = keys_of(
            [decoded(line) for line in lines[chunk]]
        )
        columns = [
            keys.view(np.int64),
            digests[chunk][line_indices],
            is_segment,
            np.zeros_like(is_segment),
        ]
        parts.append(np.rec.fromarrays(columns, _ENTRY_DTYPE))
    return np.concatenate(parts)


def _with_refined_cuts(oversized: DataFrame, limit: EditLimit) -> DataFrame:
    """Join each line in an oversized bucket to that bucket's `cuts` for every shorter or equal candidate length."""

    def add_length(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, [
            len(decoded(line)) for line in batch["line"].to_pylist()
        ]

    def compute_cuts(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:-1], [
            choose_selective_cuts(list(map(decoded, sample.as_py())), limit)
            for sample in batch["sample"]
        ]

    schema = "bucket long, digest long, is_segment boolean, line binary, length int"
    lines = map_chunks(
        oversized.select("bucket", "digest", "is_segment", "line"), add_length, schema
    )
    samples = (
        top_n_per_key(
            lines.filter("is_segment"),
            ["bucket", "length"],
            [F.col("digest")],
            _SAMPLE_LINES,
            "rank",
        )
        .filter((F.col("rank") - 1) * F.length("line") < TILE_BYTES)
        .groupBy("bucket", "length")
        .agg(F.min("digest").alias("seed"), F.collect_list("line").alias("sample"))
    )
    cuts = materialize(
        map_chunks(
            samples,
            compute_cuts,
            "bucket long, shorter int, seed long, cuts array<int>",
        )
    )
    probes = lines.withColumn(
        "shorter", F.explode(F.sequence(F.col("length") - limit.max_edits, "length"))
    )
    with_cuts = join_lookup(
        probes, cuts, ["bucket", "shorter"], "inner", spread_by=["digest"], stored=True
    )
    return with_cuts.select(
        "bucket",
        "digest",
        F.expr("is_segment AND length = shorter"),
        "line",
        "seed",
        "cuts",
    )


def _build_refined_entries(packet: pa.RecordBatch) -> np.ndarray:
    """Build key entries from the refined cuts.

    Lines without cuts keep their original bucket. Buckets with identical members share a seed, so they merge.
    """
    entries = set()
    for bucket, digest, is_indexed, line, seed, cuts in as_rows(packet):
        if not cuts:
            entries.add((bucket, digest, is_indexed, False))
        for segment, shift, substring in generate_probes(decoded(line), cuts):
            key = _hash_line(
                substring.encode(errors="surrogateescape"), (seed + segment) % 2**64
            )
            entries.add((key, digest, is_indexed and not shift, False))
    return np.array(list(entries), _ENTRY_DTYPE)


def _find_shared_keys(
    df: DataFrame, build_entries: Callable[[pa.RecordBatch], np.ndarray], n_shards: int
) -> DataFrame:
    """Return (key, digest, is_segment) for every key that is a segment of one line and a substring of another.

    The result may include additional keys. Nearly all keys are unique, so entries are shuffled as packed arrays
    and filtered before they become Spark rows. To limit skew, a hot key sends one entry per packet to its own
    shard and spreads the rest across all shards.
    """

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _partition_entries(build_entries(packet), n_shards)
            for packet in iter_chunks(batches, _PACKET_BYTES)
        )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = b"".join(
            chain.from_iterable(batch["entries"].to_pylist() for batch in batches)
        )
        entries, starts, counts = _group_by_key(np.frombuffer(buffer, _ENTRY_DTYPE))
        has_multiple_lines = np.minimum.reduceat(
            entries["digest"], starts
        ) != np.maximum.reduceat(entries["digest"], starts)
        has_segment, is_hot = (
            np.logical_or.reduceat(entries[name], starts)
            for name in ("is_segment", "is_hot")
        )
        shared = entries[np.repeat(has_multiple_lines & has_segment | is_hot, counts)]
        yield [shared[name].copy() for name in ("key", "digest", "is_segment")]

    packets = map_partitions(
        df, pack_entries, "shard int, entries binary"
    ).repartitionById(n_shards, "shard")
    shared = map_partitions(
        packets, filter_shared, "key long, digest long, is_segment boolean"
    )
    return materialize(
        shared.groupBy("key", "digest").agg(F.bool_or("is_segment").alias("is_segment"))
    )


def _group_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = entries.take(np.argsort(entries["key"]))
    starts = find_run_starts(entries["key"])
    return entries, starts, np.diff(starts, append=len(entries))


def _partition_entries(entries: np.ndarray, n_shards: int) -> Columns:
    entries, starts, counts = _group_by_key(entries)
    entries["is_hot"] = is_spread = np.repeat(counts > _HOT_KEY_THRESHOLD, counts)
    is_spread[starts] = False
    shard_ids = (
        np.where(is_spread, entries["digest"], entries["key"]) % n_shards
    ).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_starts(shard_ids[order])
    return shard_ids[order[offsets]].astype(np.int32), [
        part.tobytes() for part in np.split(entries.take(order), offsets)[1:]
    ]


def _assign_buckets(lines: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Return the `lines` (digest, size) that share a key, with their tile assignment in each of their `buckets`.

    Lines that have the key as a segment go in the first tiles. The remaining lines only probe, so they do not
    need to be compared with each other.
    """
    size, is_segment, index_tiles, probe_tiles = map(
        F.col, ("size", "is_segment", "first_tiles", "last_tiles")
    )

    def count_tiles(condition: Column) -> Column:
        return F.ceil(
            F.greatest(
                F.count_if(condition) / TILE_LINES,
                F.sum(F.when(condition, size)) / TILE_BYTES,
            )
        )

    keyed_lines = materialize(shared_keys.join(lines.hint("merge"), "digest"))
    buckets = keyed_lines.groupBy("key").agg(
        F.count("*").alias("lines"),
        count_tiles(is_segment).alias("first_tiles"),
        count_tiles(~is_segment).alias("last_tiles"),
        (F.count_if(is_segment) > CROWD).alias("is_crowded"),
    )
    tile = F.when(is_segment, F.pmod("digest", index_tiles)).otherwise(
        index_tiles + F.pmod("digest", probe_tiles)
    )
    tiles_to_compare = (
        F.when(is_segment, index_tiles + probe_tiles)
        .otherwise(index_tiles)
        .alias("tiles_to_meet")
    )
    bucket = F.struct(
        F.col("key").alias("bucket"),
        tile.alias("tile"),
        tiles_to_compare,
        is_segment,
        "is_crowded",
    )
    return (
        join_lookup(
            keyed_lines,
            buckets.filter("lines > 1"),
            ["key"],
            "inner",
            spread_by=["digest"],
            counted_in="lines",
        )
        .filter(index_tiles > 0)
        .groupBy(lines.columns)
        .agg(F.collect_set(bucket).alias("buckets"))
    )


def _verify_candidates(candidates: DataFrame, limit: EditLimit) -> DataFrame:
    def verify(*columns: Sequence) -> Iterator[tuple]:
        doc_ids, line_nos, digests, is_segment, lines = columns
        for later, earlier in find_first_similar_lines(
            list(map(decoded, lines)), is_segment, limit
        ):
            yield doc_ids[later], line_nos[later], digests[later], (
                doc_ids[earlier],
                line_nos[earlier],
            )

    schema = "doc_id long, line_no int, digest long, earlier struct<doc_id: long, line_no: int>"
    return compare_tiles(candidates, verify, schema)
