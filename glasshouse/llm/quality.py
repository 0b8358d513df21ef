"""A quality classifier using NBSVM, a support vector machine on naive Bayes features (Wang and Manning 2012).

Each text is represented as binary n-gram features, scaled by their log-count ratio between high- and
low-quality texts. A linear hinge-loss model is fitted to those vectors by dual coordinate descent
(Hsieh et al. 2008). Vectors are L2-normalized, so that long and short texts get comparable scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.arrays import RaggedArray, splitmix64
from glasshouse.llm.classifiers import (
    TrainingSample,
    Vocabulary,
    sigmoid,
    select_top_features,
)
from glasshouse.llm.words import NORMALIZE_TABLE, concat_texts, hash_ngrams, hash_spans

_SPACE, _WORD, _SYMBOL = range(3)
_CHAR_CLASS_TABLE = bytes(
    _WORD if NORMALIZE_TABLE[byte] else _SYMBOL if byte > 32 else _SPACE
    for byte in range(256)
)

# bytes.translate table that maps word characters to their shape ("a", "A" or "0"). Symbols map to themselves.
_WORD_SHAPE_TABLE = bytes(
    (
        ord(
            "a"
            if byte > 127 or chr(byte).islower()
            else "A" if chr(byte).isupper() else "0"
        )
        if NORMALIZE_TABLE[byte]
        else byte
    )
    for byte in range(256)
)

# With this slope, a text on the SVM margin scores 0.95 or 0.05.
_SIGMOID_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    vocabulary: Vocabulary
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        bags = self.vocabulary.bags(texts)
        rows = bags.rows
        feature_values = self.ratios[bags.values]
        dot_products = np.bincount(
            rows, feature_values * self.weights[bags.values], len(bags)
        )
        norms = np.sqrt(np.bincount(rows, feature_values**2, len(bags)))
        return sigmoid(
            _SIGMOID_SLOPE * (dot_products / np.where(norms > 0, norms, 1) + self.bias)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    min_texts: int = 3,
    max_features: int = 100_000,
    max_rows: int = 20_000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts `labels` (doc_id, label 0 or 1) from text alone. Apply it with `classifiers.score_text`.

    Training uses a sample of at most `max_rows` labelled texts and `max_bytes`. The vocabulary is the
    `max_features` most frequent n-grams that occur in at least `min_texts` of them. Null, empty and fully
    out-of-vocabulary texts are scored by the bias alone. With no labelled texts, all scores are 0.5.
    """
    sample = TrainingSample.draw(documents, labels, max_rows, max_bytes, seed)
    doc_freq = F.col("negatives") + F.col("positives")
    vocabulary = select_top_features(
        sample.feature_counts(ngrams).filter(doc_freq >= min_texts),
        doc_freq,
        max_features,
        ngrams,
    )
    num_features = len(vocabulary)

    def train(
        targets: np.ndarray, bags: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        ratios = log_count_ratios(bags, targets, num_features)
        return ratios, *dual_coordinate_descent(
            bags, ratios, 2.0 * targets - 1, cost, seed
        )

    return QualityModel(
        vocabulary, *sample.fit(lambda texts: [vocabulary.bags(texts)], train)
    )


def ngrams(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, row indices) for token 1-2-grams and token shape 1-3-grams. A token is a word or a run of symbols.

    A shape encodes the token's first and last character classes, whether it is short, and whether it
    repeats one of the previous two tokens. Shapes generalize to words and languages unseen in training.
    """
    data, text_starts = concat_texts(texts)
    char_classes = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)
    boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
    is_token = char_classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    tokens = RaggedArray(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )

    rows = tokens.rows
    is_repeat = np.zeros(len(starts), np.int64)
    for lag in (1, 2):
        is_repeat[lag:] |= (tokens.values[lag:] == tokens.values[:-lag]) & (
            rows[lag:] == rows[:-lag]
        )
    char_shapes = np.frombuffer(data.translate(_WORD_SHAPE_TABLE), np.uint8)
    shape_codes = (
        (is_repeat * 2 + (ends - starts > 3)) * 256 + char_shapes[starts]
    ) * 256 + char_shapes[ends - 1]
    shapes = RaggedArray(splitmix64(~shape_codes.view(np.uint64)), tokens.offsets)

    for sequence, n in (
        (tokens, 1),
        (tokens, 2),
        (shapes, 1),
        (shapes, 2),
        (shapes, 3),
    ):
        ngram_hashes = hash_ngrams(sequence, n)
        yield ngram_hashes.values, ngram_hashes.rows


def log_count_ratios(
    bags: RaggedArray, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's Laplace-smoothed frequency in class 1 to that in class 0."""
    counts = np.ones((2, num_features))
    for row, label in enumerate(labels):
        counts[label, bags[row]] += 1
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    return np.log(frequencies[1] / frequencies[0])


def dual_coordinate_descent(
    bags: RaggedArray,
    feature_scales: np.ndarray,
    signed_labels: np.ndarray,
    cost: float,
    seed: int,
    passes: int = 40,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus `cost` times the total hinge loss.

    Example i is the L2-normalized vector of `feature_scales` at the indices in bag i, plus a constant 1 for the bias.
    """
    weights, bias = np.zeros(len(feature_scales)), 0.0
    duals = np.zeros(len(bags))
    norms = [np.linalg.norm(feature_scales[bags[row]]) for row in range(len(bags))]
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        max_step = 0.0
        for row in rng.permutation(len(bags)):
            feature_ids = bags[row].astype(np.intp)
            vector = feature_scales[feature_ids] / (norms[row] or 1)
            gradient = signed_labels[row] * (weights[feature_ids] @ vector + bias) - 1
            curvature = 2 if norms[row] else 1
            step = min(max(duals[row] - gradient / curvature, 0), cost) - duals[row]
            if step:
                duals[row] += step
                weights[feature_ids] += step * signed_labels[row] * vector
                bias += step * signed_labels[row]
                max_step = max(max_step, abs(step))
        if max_step <= tolerance * min(cost, 1):
            break
    return weights, float(bias)
