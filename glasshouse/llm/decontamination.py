"""Detect benchmark contamination in a corpus with a distributed positional inverted index.

The index is a table of segments, each holding the postings for a few megabytes of documents. Building
it requires no shuffle, and frequent words cannot cause task skew. Once persisted, it can be queried
with any number of benchmarks without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.numbers import zero_if_null
from glasshouse.llm.arrays import RaggedArray, concat_ranges, find_run_starts
from glasshouse.llm.postings import Phrases, Postings
from glasshouse.llm.tasks import (
    Columns,
    as_rows,
    select_id_and_text,
    iter_chunks,
    map_partitions,
    map_chunks,
    text_bytes,
)
from glasshouse.llm.words import hash_ngrams, hash_words
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.ordered import with_window_columns, running_sum
from glasshouse.operators.shapes import union_all
from glasshouse.scratch import materialize, short_lived

SEGMENT_BYTES = 4 * 2**20

# Benchmarks are sent to tasks in blocks of this size, plus at most one item. Each block scans the index once.
BLOCK_BYTES = 8 * 2**20

_MATCH_SCHEMA = "segment long, row long, doc_id long, item_id string, exact boolean, start long, end long"


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index of a corpus. To persist it, write `segments` as a table and pass that back in.

    Each corpus row is a separate document, keyed by `segment` and `row` regardless of its id.
    Null text is treated as empty.
    """

    segments: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> PhraseIndex:
        def build_segment(batch: pa.RecordBatch) -> Columns:
            words = hash_words(batch["text"].to_pylist())
            return [
                [value]
                for value in (
                    batch["doc_id"].to_pylist(),
                    words.lengths,
                    *Postings.of(words).pack(),
                )
            ]

        schema = "doc_ids array<long>, lengths array<long>, terms binary, counts binary, gaps binary"
        segments_df = map_chunks(
            select_id_and_text(documents), build_segment, schema, SEGMENT_BYTES
        )
        return cls(
            materialize(
                segments_df.select(
                    F.monotonically_increasing_id().alias("segment"), "*"
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return the indexed documents as (segment, row, doc_id, n_words)."""
        exploded_df = self.segments.select(
            "segment", F.posexplode(F.arrays_zip("doc_ids", "lengths"))
        )
        return exploded_df.select("segment", "pos", "col.*").toDF(
            "segment", "row", "doc_id", "n_words"
        )

    def matches(
        self, items: DataFrame, window_words: int = 13, slop: int = 0
    ) -> DataFrame:
        """Find n-gram matches of `items` (item_id, text), as (segment, row, doc_id, item_id, exact, start, end).

        An n-gram is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches
        as an `exact` phrase, or in order with up to `slop` intervening words. Overlapping matches with the
        same item and `exact` flag are merged into one span of zero-based word positions, `[start, end)`.
        """
        items = items.select(F.col("item_id").cast("string"), text_bytes()).distinct()
        sized_df = items.withColumn(
            "size", F.length("text") + zero_if_null(F.octet_length("item_id")) + 1
        )
        cumulative_df = with_window_columns(
            sized_df, [], ["item_id", F.xxhash64("text")], end=running_sum("size")
        )
        blocks_df = materialize(
            cumulative_df.withColumn(
                "block", F.floor((F.col("end") - F.col("size")) / BLOCK_BYTES)
            )
        )
        last_block = blocks_df.agg(F.max("block")).first()[0] or 0
        return union_all(
            materialize(
                self._search(
                    blocks_df.filter(F.col("block") == block).toArrow(),
                    window_words,
                    slop,
                )
            )
            for block in range(last_block + 1)
        )

    def _search(self, items: pa.Table, window_words: int, slop: int) -> DataFrame:
        item_ids = items["item_id"].to_pylist()
        texts = items["text"].to_pylist()

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            windows, items_by_window = _distinct_windows(
                hash_words(texts), window_words
            )
            item_id_array = pa.array(item_ids, pa.string())
            for chunk in iter_chunks(batches):
                for segment, doc_ids, lengths, *packed in as_rows(chunk):
                    postings = Postings.unpack(lengths, *packed)
                    row, item, is_exact, start, end = _find_match_spans(
                        postings, windows, items_by_window, slop
                    )
                    doc_id = pa.array(doc_ids, pa.int64()).take(row)
                    yield np.full(len(row), segment), row, doc_id, item_id_array.take(
                        item
                    ), is_exact == 1, start, end

        segments_df = self.segments.select(
            "segment", "doc_ids", "lengths", "terms", "counts", "gaps"
        )
        return map_partitions(segments_df, search_partition, _MATCH_SCHEMA)


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    slop: int = 2,
    one_in: int = 20,
) -> DataFrame:
    """Measure the benchmark overlap of each corpus row.

    Returns doc_id, n_words, n_hit (words covered by exact n-gram matches), the sorted `item_ids` of those
    matches, n_near (words covered by any match within `slop`), and `contaminated`: whether n_hit is positive
    and at least 1 / `one_in` of n_words. Items with a null id still match, but are omitted from `item_ids`.

    Texts are never truncated. Texts without words are never flagged, and an empty benchmark flags nothing.
    Benchmark items are deduplicated, but documents are not. An empty corpus returns no rows.
    """
    matches_df = index.matches(benchmark, window_words, slop)
    span = F.struct("start", "end")
    overlap_df = matches_df.groupBy("segment", "row").agg(
        _count_covered_words(F.collect_set(F.when(F.col("exact"), span))).alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias(
            "item_ids"
        ),
        _count_covered_words(F.collect_set(span)).alias("n_near"),
    )
    n_hit = zero_if_null(F.col("n_hit"))
    return (
        index.documents()
        .join(overlap_df.hint("merge"), ["segment", "row"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            zero_if_null(F.col("n_near")).alias("n_near"),
            ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    one_in: int = 20,
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Each row is evaluated on its own text, regardless of its id."""
    keyed_df = documents.select(
        F.xxhash64("doc_id", "text").alias("doc_id"), F.struct("*").alias("row")
    )
    with short_lived() as materialize_result:
        index = PhraseIndex.build(keyed_df.select("doc_id", "row.text"))
        report_df = measure_contamination(
            index, benchmark, window_words=window_words, slop=0, one_in=one_in
        )
        contaminated_df = materialize_result(
            report_df.filter("contaminated").groupBy("doc_id").count()
        )
    clean_df = join_lookup(
        keyed_df,
        contaminated_df,
        ["doc_id"],
        "left_anti",
        spread_by=["doc_id"],
        stored=True,
        counted_in="count",
    )
    return clean_df.select("row.*")


def _distinct_windows(
    words: RaggedArray, window_words: int
) -> tuple[Phrases, RaggedArray]:
    """Return the distinct n-gram windows and the indices of the items containing each one."""
    hashes = hash_ngrams(words, window_words, keep_short=True)
    starts = concat_ranges(words.offsets[:-1], hashes.lengths)
    items = hashes.rows
    order = np.argsort(hashes.values, kind="stable")
    order = order[find_run_starts(hashes.values[order], items[order])]
    run_starts = find_run_starts(hashes.values[order])
    sizes = np.minimum(words.lengths, window_words)[items[order[run_starts]]]
    windows = Phrases(
        *np.unique(words.values, return_inverse=True), starts[order[run_starts]], sizes
    )
    return windows, RaggedArray(items[order], np.append(run_starts, len(order)))


def _find_match_spans(
    postings: Postings, windows: Phrases, items_by_window: RaggedArray, slop: int
) -> np.ndarray:
    """Return one segment's merged match spans as a 5 x N array with rows (document, item, is_exact, start, end)."""
    spans = np.empty((5, 0), np.int64)
    for window, first_pos, last_pos in postings.find(windows, slop):
        row = postings.document_of(first_pos)
        items = items_by_window.take(window)
        start = first_pos - postings.document_offsets[row]
        size = last_pos - first_pos + 1
        new_spans = np.stack(
            [row, window, size == windows.sizes[window], start, start + size]
        )[:, items.rows]
        new_spans[1] = items.values
        spans = _merge_spans(np.hstack([spans, new_spans]))
    return spans


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    spans = spans[:, np.lexsort(spans[::-1])]
    # Offset each group past all earlier ones so that a single running maximum works across groups.
    group_offsets = (
        np.searchsorted(find_run_starts(*spans[:3]), np.arange(spans.shape[1]), "right")
        << 32
    )
    max_end = np.maximum.accumulate(group_offsets + spans[4])
    run_starts = np.flatnonzero(group_offsets + spans[3] > np.append(0, max_end)[:-1])
    return np.vstack([spans[:4, run_starts], np.maximum.reduceat(spans[4], run_starts)])


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        n_words = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(n_words.alias("words"), max_end.alias("reach"))

    initial = F.struct(
        F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach")
    )
    return F.aggregate(F.sort_array(spans), initial, add_span)["words"]
