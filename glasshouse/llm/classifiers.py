"""Shared text classifier utilities: bounded training samples, distributed vocabulary building, and scoring."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.llm.arrays import RaggedArray, find_run_starts, splitmix64
from glasshouse.llm.tasks import (
    Columns,
    select_id_and_text,
    iter_chunks,
    map_partitions,
    map_chunks,
    set_default_arrow_batch_size,
    text_bytes,
)
from glasshouse.operators.latest import latest_per_key
from glasshouse.scratch import materialize

T = TypeVar("T")

# Yields any number of (feature hashes, text indices) chunks for a batch of texts.
Featurizer = Callable[[Sequence[bytes]], Iterator[tuple[np.ndarray, np.ndarray]]]


class TextModel(Protocol):
    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a score in [0, 1] for each text. Higher scores mean label 1 is more likely."""


def score_text(model: TextModel, text_col: str = "text") -> Column:
    """Return a column that scores each text with `model`, without truncation or a shuffle.

    Null is scored as an empty string. No other column is used, so identical texts get identical scores.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch([texts], ["text"])])
        return pa.array(
            np.concatenate(
                [[], *(model.scores(chunk["text"].to_pylist()) for chunk in chunks)]
            )
        )

    set_default_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in every filter and projection.
    return scores.asNondeterministic()(text_bytes(text_col))


class Vocabulary:
    """A model's known features, indexed in hash order."""

    _SHIFT = np.uint64(42)

    def __init__(self, featurize: Featurizer, features: np.ndarray):
        self.featurize = featurize
        self.features = np.sort(features)
        # Most features are out of vocabulary. This hash prefix table rejects them without a binary search.
        self._has_prefix = np.zeros(2 ** (64 - int(self._SHIFT)), bool)
        self._has_prefix[self.features >> self._SHIFT] = True

    def __len__(self) -> int:
        return len(self.features)

    def __reduce__(self) -> tuple:
        return type(self), (self.featurize, self.features)

    def bags(self, texts: Sequence[bytes], max_repeats: int = 1) -> RaggedArray:
        """Encode each text as a bag of vocabulary indices, keeping up to `max_repeats` occurrences of each."""
        pair_chunks = [np.empty(0, np.int64)]
        for features, rows in self.featurize(texts):
            candidates = np.flatnonzero(
                self._has_prefix[(features >> self._SHIFT).view(np.int64)]
            )
            indices = np.minimum(
                np.searchsorted(self.features, features[candidates]), len(self) - 1
            )
            pair_chunks.append(
                (rows[candidates] << 32 | indices)[
                    self.features[indices] == features[candidates]
                ]
            )
        pairs = np.sort(np.concatenate(pair_chunks))
        pairs = np.delete(
            pairs,
            max_repeats + np.flatnonzero(pairs[max_repeats:] == pairs[:-max_repeats]),
        )
        return RaggedArray(
            pairs.astype(np.int32),
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class TrainingSample:
    """Labeled training rows (draw, label, text) and the row counts for labels 0 and 1."""

    rows: DataFrame
    class_sizes: tuple[int, int]

    @classmethod
    def draw(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int,
        max_bytes: int,
        seed: int,
    ) -> TrainingSample:
        """Deterministically sample up to `max_rows` untruncated texts, totaling at most `max_bytes`.

        `labels` has columns (doc_id, label). Null ids and labels other than 0 and 1 are ignored. Rows are
        deduplicated by id and by text, keeping the highest label. Texts over `max_bytes // 8` are excluded.
        """
        texts_df = select_id_and_text(documents)
        sampled_df = (
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("label").cast("int").alias("label"))
            .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
            .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
            .orderBy("draw")
            .limit(max_rows)
        )
        labeled_df = texts_df.join(F.broadcast(sampled_df), "doc_id").filter(
            F.length("text") <= max_bytes // 8
        )
        per_id_df = latest_per_key(
            labeled_df.withColumn("digest", F.xxhash64("text")), ["draw"], ["digest"]
        )
        rows = materialize(
            latest_per_key(per_id_df, ["digest"], ["label", "draw"]).select(
                "draw", "label", "text"
            )
        )
        sizes = (
            rows.select("draw", "label", F.length("text").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        within_budget = sizes.filter(np.cumsum(sizes["size"].to_numpy()) <= max_bytes)
        if within_budget.num_rows < sizes.num_rows:
            rows = rows.filter(
                F.col("draw") < sizes["draw"][within_budget.num_rows].as_py()
            )
        n_positives = int(within_budget["label"].to_numpy().sum())
        return cls(rows, (within_budget.num_rows - n_positives, n_positives))

    def feature_counts(self, featurize: Featurizer) -> DataFrame:
        """Return the document frequency of each `feature` per class, as `negatives` and `positives`."""

        def count_features(batch: pa.RecordBatch) -> Columns:
            features, rows = map(
                np.concatenate, zip(*featurize(batch["text"].to_pylist()))
            )
            _, unique_idx = np.unique(
                features + splitmix64(rows.view(np.uint64)), return_index=True
            )
            unique_idx = unique_idx[np.argsort(features[unique_idx])]
            run_starts = find_run_starts(features[unique_idx])
            positives = np.add.reduceat(
                batch["label"].to_numpy()[rows[unique_idx]], run_starts
            )
            return (
                features[unique_idx[run_starts]].view(np.int64),
                np.diff(run_starts, append=len(unique_idx)) - positives,
                positives,
            )

        counts_df = map_chunks(
            self.rows, count_features, "feature long, negatives long, positives long"
        )
        return counts_df.groupBy("feature").agg(
            *(F.sum(name).alias(name) for name in ("negatives", "positives"))
        )

    def fit(
        self,
        encode: Callable[[Sequence[bytes]], Sequence[RaggedArray]],
        train: Callable[..., T],
    ) -> T:
        """Encode the texts as integer arrays in parallel, then run `train(labels, *arrays)` in a single task."""
        empty_arrays = encode([])
        if not sum(self.class_sizes):
            return train(np.empty(0, np.int32), *empty_arrays)

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            return (
                batch["draw"],
                batch["label"],
                *(array.to_arrow() for array in encode(batch["text"].to_pylist())),
            )

        def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            _, labels, *arrays = pa.concat_batches(list(batches)).columns
            yield [
                [
                    pickle.dumps(
                        train(labels.to_numpy(), *map(RaggedArray.from_arrow, arrays))
                    )
                ]
            ]

        array_fields = (f"list_{i} array<int>" for i in range(len(empty_arrays)))
        examples_df = map_chunks(
            self.rows,
            encode_batch,
            ", ".join(["draw long", "label int", *array_fields]),
        )
        [row] = map_partitions(
            examples_df.repartition(1).sortWithinPartitions("draw"),
            train_partition,
            "model binary",
        ).collect()
        return pickle.loads(row.model)


def select_top_features(
    counts_df: DataFrame, importance: Column, vocab_size: int, featurize: Featurizer
) -> Vocabulary:
    """Build a vocabulary from the top `vocab_size` features by `importance`."""
    top_df = (
        counts_df.select("feature", importance.alias("merit"))
        .orderBy(F.desc("merit"), "feature")
        .limit(vocab_size)
    )
    return Vocabulary(featurize, top_df.toArrow()["feature"].to_numpy().view(np.uint64))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
