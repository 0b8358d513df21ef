"""Toxicity classifier using mean-pooled subword embeddings and a linear softmax (Joulin et al. 2017).

Each word is represented by itself and its character n-grams, so a misspelled insult still shares most
features with the spelling seen in training. Embeddings and softmax are trained jointly by gradient descent.

Averaging over a long document would dilute a short toxic section. Texts are therefore split into passages
that are pooled separately, and a text's score is its maximum passage score, in both training and inference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    chunk_by_size,
    splitmix64,
)
from glasshouse.llm.classifiers import (
    TrainingSample,
    Vocabulary,
    score_text,
    select_top_features,
)
from glasshouse.llm.tasks import CHUNK_BYTES
from glasshouse.llm.words import (
    HASH_BASE,
    NORMALIZE_TABLE,
    to_code_points,
    decoded,
    lowercase_utf8,
    hash_words,
)

SHORTEST_SUBWORD, LONGEST_SUBWORD = 3, 6
PASSAGE_WORDS = 200

# Neutral words added to each passage's average, so one borderline word cannot flag a short text as toxic.
_PADDING_WORDS = 60

# Cap on a subword's count per passage, so spamming a harmless word cannot give it the weight of an insult.
_MAX_REPEATS = 4

# Fraction of subwords dropped in each update. This simulates misspellings and makes the model robust to them.
_DROPOUT = 0.5

# Initial learning rates for the embeddings, softmax weights and bias.
_LEARNING_RATES = (0.02, 0.02, 0.1)

_NORMALIZE_TO_SPACES_TABLE = NORMALIZE_TABLE.replace(b"\0", b" ")


class PassageBags(NamedTuple):
    """Each text's in-vocabulary `subwords` in passage order, with subword and word counts per passage."""

    subwords: RaggedArray
    n_subwords: RaggedArray
    n_words: RaggedArray

    @classmethod
    def of(cls, texts: Sequence[bytes], vocabulary: Vocabulary) -> PassageBags:
        passages_by_text = [split_passages(text) for text in texts]
        passages = [passage for group in passages_by_text for passage in group]
        passage_offsets = lengths_to_offsets(list(map(len, passages_by_text)))
        bags = [
            vocabulary.bags(passages[chunk], _MAX_REPEATS)
            for chunk in chunk_by_size(list(map(len, passages)), CHUNK_BYTES)
        ]
        empty = np.empty(0, np.int32)
        n_subwords = np.concatenate(
            [empty, *(bag.lengths for bag in bags)], dtype=np.int32
        )
        return cls(
            RaggedArray(
                np.concatenate([empty, *(bag.values for bag in bags)]),
                lengths_to_offsets(n_subwords)[passage_offsets],
            ),
            RaggedArray(n_subwords, passage_offsets),
            RaggedArray(
                np.array(
                    [passage.count(b" ") + bool(passage) for passage in passages],
                    np.int32,
                ),
                passage_offsets,
            ),
        )

    @property
    def shares(self) -> np.ndarray:
        """Pooling weight of one subword in each passage, scaled to about 1 for a full-length passage."""
        return PASSAGE_WORDS / (self.n_words.values + _PADDING_WORDS)

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool the subword vectors of each passage. Out-of-vocabulary subwords count as zero."""
        counts = self.n_subwords.values
        passage_indices = np.repeat(np.arange(len(counts)), counts)
        sums = [
            np.bincount(passage_indices, column[self.subwords.values], len(counts))
            for column in vectors.T
        ]
        return np.stack(sums, axis=1) * self.shares[:, None]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring passage, taking the first on ties."""
        starts = self.n_words.offsets[:-1]
        max_indices = np.flatnonzero(
            scores
            == np.repeat(np.maximum.reduceat(scores, starts), self.n_words.lengths)
        )
        return max_indices[np.searchsorted(max_indices, starts)]


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        bags = PassageBags.of(texts, self.vocabulary)
        passage_scores = _softmax(
            np.einsum("pd,dc->pc", bags.means(self.embeddings), self.output) + self.bias
        )[:, 1]
        return passage_scores[bags.worst(passage_scores)]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    dimensions: int = 16,
    steps: int = 300,
    penalty: float = 10.0,
    min_evidence: float = 10.83,
    min_lift: float = 4.0,
    max_subwords: int = 100_000,
    max_rows: int = 20_000,
    max_bytes: int = 64 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict `labels` (doc_id, label 0 or 1) from text alone. Apply it with `classifiers.score_text`.

    Training uses a sample of at most `max_rows` labelled texts and `max_bytes`. The vocabulary holds up
    to `max_subwords` subwords that are at least `min_lift` times as frequent in toxic texts as in clean
    ones and have a G statistic of at least `min_evidence` (the default corresponds to p = 0.001).
    Null or empty text scores the same as text with no in-vocabulary subwords. If there are no labelled
    texts, all scores are 0.5.
    """
    sample = TrainingSample.draw(documents, labels, max_rows, max_bytes, seed)
    n_clean, n_toxic = sample.class_sizes
    g_statistic = _g_statistic(n_clean, n_toxic)
    meets_min_lift = F.col("positives") * n_clean >= min_lift * n_toxic * F.col(
        "negatives"
    )
    candidate_features = sample.feature_counts(subwords).filter(
        meets_min_lift & (g_statistic >= min_evidence)
    )
    vocabulary = select_top_features(
        candidate_features, g_statistic, max_subwords, subwords
    )
    embedding_shape = len(vocabulary), dimensions

    def train(targets: np.ndarray, *bags: RaggedArray) -> list[np.ndarray]:
        return train_embedding_classifier(
            PassageBags(*bags), targets, embedding_shape, steps, penalty, seed
        )

    return ToxicityModel(
        vocabulary, *sample.fit(partial(PassageBags.of, vocabulary=vocabulary), train)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below `threshold`, preserving all columns. A model trained without labels keeps every row."""
    return (
        documents.filter(score_text(model) < threshold)
        if model.bias.any() or model.output.any()
        else documents
    )


def split_passages(text: bytes) -> list[bytes]:
    """Split text evenly into the fewest passages of at most `PASSAGE_WORDS`. Text with no words gives one empty passage."""
    words = text.translate(_NORMALIZE_TO_SPACES_TABLE).split()
    n_passages = max(-(-len(words) // PASSAGE_WORDS), 1)
    boundaries = (len(words) * index // n_passages for index in range(n_passages + 1))
    return [b" ".join(words[start:stop]) for start, stop in pairwise(boundaries)]


def subwords(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, row indices) for lowercased words and their character 3- to 6-grams, including boundary markers."""
    texts = [lowercase_utf8(text) for text in texts]
    words = hash_words(texts)
    yield words.values, words.rows

    delimited_texts = [
        decoded(b"\0" + text.translate(NORMALIZE_TABLE) + b"\0") for text in texts
    ]
    code_points = to_code_points("".join(delimited_texts)).astype(np.uint64)
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in delimited_texts])
    hashes = (code_points[:-1] + HASH_BASE) * HASH_BASE + code_points[1:]
    is_within_word = np.ones(len(hashes), bool)
    for size in range(3, LONGEST_SUBWORD + 1):
        hashes = hashes[:-1] * HASH_BASE + code_points[size - 1 :]
        is_within_word = is_within_word[:-1] & (code_points[size - 2 : -1] != 0)
        if size >= SHORTEST_SUBWORD:
            positions = np.flatnonzero(is_within_word)
            yield splitmix64(hashes[positions]), rows[positions]


def train_embedding_classifier(
    bags: PassageBags,
    targets: np.ndarray,
    embedding_shape: tuple[int, int],
    steps: int,
    penalty: float,
    seed: int,
) -> list[np.ndarray]:
    """Fit and return the embeddings, softmax weights and bias using full-batch Adam (Kingma and Ba 2015)."""
    rng = np.random.default_rng(seed)
    parameters = [
        rng.uniform(-1, 1, embedding_shape) / embedding_shape[1],
        np.zeros((embedding_shape[1], 2)),
        np.zeros(2),
    ]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step, lr_scale in enumerate(np.linspace(1, 0, steps, endpoint=False), start=1):
        keep_mask = rng.random((embedding_shape[0], 1)) >= _DROPOUT
        gradients = loss_gradients(
            bags, targets, parameters[0] * keep_mask, *parameters[1:], penalty
        )
        gradients[0] *= keep_mask
        for parameter, gradient, (first_moment, second_moment), base_lr in zip(
            parameters, gradients, moments, _LEARNING_RATES
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                lr_scale
                * base_lr
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return parameters


def loss_gradients(
    bags: PassageBags,
    targets: np.ndarray,
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    bias: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    """Compute the log loss gradients using each text's highest-scoring passage.

    `penalty` is the L2 regularization strength, applied to half the squared logit contributions of each
    subword. It spreads a word's weight across its subwords, so a misspelling loses only part of it.
    """
    subword_logits = embeddings @ output_weights
    logits = bags.means(subword_logits) + bias
    top_passages = bags.worst(logits[:, 1] - logits[:, 0])
    errors = np.zeros_like(logits)
    errors[top_passages] = _softmax(logits[top_passages]) - np.eye(2)[targets]
    occurrence_grads = (
        np.repeat(error * bags.shares, bags.n_subwords.values) for error in errors.T
    )
    subword_grads = np.stack(
        [
            np.bincount(bags.subwords.values, grad, len(subword_logits))
            for grad in occurrence_grads
        ],
        axis=1,
    )
    subword_grads = subword_grads + penalty * subword_logits
    return [
        subword_grads @ output_weights.T,
        embeddings.T @ subword_grads,
        errors.sum(axis=0),
    ]


def _g_statistic(total_negatives: int, total_positives: int) -> Column:
    """Compute the G statistic (log-likelihood ratio) for the 2x2 contingency table of feature presence and label."""
    total = max(total_negatives + total_positives, 1)
    feature_rate = (F.col("negatives") + F.col("positives")) / total
    cells = []
    for feature_count, class_size in (
        (F.col("negatives"), total_negatives),
        (F.col("positives"), total_positives),
    ):
        cells += [
            (feature_count, feature_rate * class_size),
            (class_size - feature_count, (1 - feature_rate) * class_size),
        ]
    return 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
