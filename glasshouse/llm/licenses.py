"""Detect exact and modified license text using n-gram diagonal voting.

Each word n-gram in a document is joined to its occurrences in the license templates. Each hit votes
for a diagonal: its document position minus its template position. A diagonal that receives every
vote is an exact match. Insertions and deletions shift the diagonal slightly, so the remaining
diagonals are merged with their neighbours into bands, and each band is verified by aligning its hits.

Only hits are shuffled, never document text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glasshouse.llm.arrays import concat_ranges
from glasshouse.llm.license_templates import TEMPLATES, LicenseTemplate
from glasshouse.llm.tasks import (
    Columns,
    rows_to_columns,
    as_rows,
    select_id_and_text,
    map_chunks,
)
from glasshouse.llm.words import hash_ngrams, hash_words
from glasshouse.scratch import materialize

# Limits the size of the broadcast template n-gram index.
MAX_TEMPLATE_WORDS = 1_000_000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    ngram_size: int = 3,
    max_shift: int = 8,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return doc_id, n_words and license `matches` (in text order) for every row, regardless of its id.

    Each match is (start, end, template, label, coverage), where the zero-based word range [start, end)
    matches the template at that index. Coverage is the number of aligned words divided by the longer of
    the template and the span, so it is 1 only for an exact match. All exact matches are returned, even
    if they overlap. A fuzzy match allows up to `max_shift` inserted or deleted words per gap.

    Matching ignores case and ASCII punctuation. Null or empty text has no words and no matches, and long
    text is not truncated. Duplicate rows each get their own result, other columns are ignored, and an
    empty corpus returns no rows.
    """
    words = hash_words([template.text.encode() for template in templates])
    if (
        not len(words)
        or words.lengths.min() < ngram_size
        or len(words.values) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need {ngram_size} words each, and at most {MAX_TEMPLATE_WORDS} together"
        )
    ngrams = hash_ngrams(words, ngram_size)
    template_index = {
        "gram": ngrams.values.view(np.int64),
        "template": ngrams.rows,
        "template_words": words.lengths[ngrams.rows],
        "place": concat_ranges(np.zeros_like(ngrams.lengths), ngrams.lengths),
    }
    hits = _find_ngram_hits(
        documents,
        documents.sparkSession.createDataFrame(pa.table(template_index)),
        ngram_size,
    )

    diagonals = (
        hits.filter(F.isnotnull("template"))
        .groupBy(
            "row",
            "template",
            "template_words",
            (F.col("position") - F.col("place")).alias("diagonal"),
        )
        .agg(
            F.count("*").alias("votes"),
            F.collect_list(F.array("position", "place")).alias("hits"),
        )
    )
    is_exact = F.col("votes") == F.col("template_words") - ngram_size + 1
    exact_spans = diagonals.filter(is_exact).select(
        "row",
        "template",
        "diagonal",
        F.col("diagonal") + F.col("template_words"),
        F.lit(1.0),
    )
    spans = _find_fuzzy_matches(
        diagonals.filter(~is_exact), ngram_size, max_shift, min_coverage
    ).union(exact_spans)

    label = F.lit([template.label for template in templates])[
        F.col("template").cast("int")
    ]
    match = F.struct("start", "end", "template", label.alias("label"), "coverage")
    matches = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return (
        hits.groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"))
        .join(matches.hint("merge"), "row", "left")
        .select("doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches"))
    )


def _find_ngram_hits(
    documents: DataFrame, template_index: DataFrame, ngram_size: int
) -> DataFrame:
    """Return n-grams that match a template, plus each document's first row so that no document is dropped."""

    def compute_ngrams(batch: pa.RecordBatch) -> Columns:
        words = hash_words(batch["text"].to_pylist())
        return batch["doc_id"], words.lengths, hash_ngrams(words, ngram_size).to_arrow()

    return materialize(
        map_chunks(
            select_id_and_text(documents),
            compute_ngrams,
            "doc_id long, n_words long, grams array<long>",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .select(
            "row",
            "doc_id",
            "n_words",
            F.posexplode_outer("grams").alias("position", "gram"),
        )
        .join(F.broadcast(template_index), "gram", "left")
        .filter(
            F.isnotnull("template") | F.isnull("position") | (F.col("position") == 0)
        )
        .drop("gram")
    )


def _find_fuzzy_matches(
    diagonals: DataFrame, ngram_size: int, max_shift: int, min_coverage: float
) -> DataFrame:
    def verify_bands(batch: pa.RecordBatch) -> Columns:
        return rows_to_columns(
            (row_id, template, *span)
            for row_id, template, template_length, hits in as_rows(batch)
            for span in find_aligned_spans(
                hits, template_length, ngram_size, max_shift, min_coverage
            )
        )

    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    is_new_band = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_shift
    )
    bands = (
        diagonals.withColumn("band", F.count_if(is_new_band).over(diagonal_window))
        .groupBy("row", "template", "template_words", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
        )
        .filter(F.col("votes") * ngram_size >= min_coverage * F.col("template_words"))
        .select("row", "template", "template_words", "hits")
    )
    return map_chunks(
        bands,
        verify_bands,
        "row long, template long, start long, end long, coverage double",
    )


def find_aligned_spans(
    hits: Sequence[Sequence[int]],
    template_length: int,
    ngram_size: int,
    max_shift: int,
    min_coverage: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield non-overlapping (start, end, coverage) spans from sorted (text position, template position) hits.

    Voting ignores word order, so a span counts only the words in a chain of hits that advances in both
    the text and the template.
    """
    text_positions = [text_pos for text_pos, _ in hits]
    chains: list[tuple[int, int]] = []
    for text_pos, template_pos in hits:
        best = (ngram_size, text_pos)
        for prev_idx in range(
            bisect_left(text_positions, text_pos - template_pos - max_shift),
            len(chains),
        ):
            text_gap = text_pos - hits[prev_idx][0]
            template_gap = template_pos - hits[prev_idx][1]
            if (
                min(text_gap, template_gap) > 0
                and abs(text_gap - template_gap) <= max_shift
            ):
                n_aligned, start = chains[prev_idx]
                best = max(
                    best, (n_aligned + min(ngram_size, text_gap, template_gap), start)
                )
        chains.append(best)

    ends = [text_pos + ngram_size for text_pos in text_positions]
    spans = [
        (n_aligned / max(template_length, end - start), start, end)
        for (n_aligned, start), end in zip(chains, ends)
    ]
    covered_positions: set[int] = set()
    for coverage, start, end in sorted(spans, reverse=True):
        if coverage >= min_coverage and covered_positions.isdisjoint(range(start, end)):
            covered_positions.update(range(start, end))
            yield start, end, coverage
