import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from glasshouse.llm.arrays import RaggedArray, lengths_to_offsets
from glasshouse.llm.classifiers import TrainingSample, Vocabulary, score_text
from glasshouse.llm.jobs import quality_scores, toxicity_scores
from glasshouse.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
)
from glasshouse.llm.toxicity import (
    PassageBags,
    drop_toxic,
    fit_toxicity_model,
    loss_gradients,
    split_passages,
    subwords,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    random_text,
)
from tests.support import read_table_rows, values

# Made-up words that stand in for toxic terms.
INSULTS = ["grobwazzock", "fuzzwhipple", "quaggyvetch"]


def make_labels(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    insults = [
        random.Random(seed).choice(INSULTS) if seed % 4 == 0 else ""
        for seed in range(240)
    ]
    texts = [
        f"{random_text(seed, 10 + seed)} {insult}"
        for seed, insult in enumerate(insults)
    ]
    return fit_toxicity_model(
        make_corpus(spark, texts),
        make_labels(spark, [int(bool(insult)) for insult in insults]),
    )


@pytest.mark.parametrize(
    ("job", "label", "fold", "least_recall"),
    [
        (quality_scores, "quality", (3, 1), 0.98),
        (toxicity_scores, "toxic", (5, 0), 0.92),
    ],
)
def test_held_out_recall_exceeds_minimum_for_both_classes(
    spark, data_dir, job, label, fold, least_recall
):
    input_dir = f"{data_dir}/../sf0.1"
    scored = collect_by_id(job(spark, input_dir))
    assert len(scored) == len(read_table_rows(input_dir, "documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        row
        for row in read_table_rows(input_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    for true_label in (0, 1):
        is_correct = [
            scored[row["doc_id"]]["predicted"] == true_label
            for row in held_out
            if row[label] == true_label
        ]
        assert np.mean(is_correct) > least_recall


@pytest.mark.parametrize("job", [quality_scores, toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, data_dir, tmp_path, job
):
    baseline = collect_by_id(job(spark, data_dir))
    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, row in baseline.items() if row["held_out"]]
    )
    flipped_labels = {
        name: F.when(is_held_out, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    spark.read.parquet(f"{data_dir}/labels.parquet").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(job(spark, str(tmp_path))) == baseline


def test_detects_unseen_misspellings_even_at_end_of_long_text(spark, toxicity_model):
    texts = [
        f"{random_text(900, 50)} {word}"
        for word in ("GROBWAZZZOCK", "fuzwhipples", "qu4ggyvetch", "kitten")
    ]
    filtered_df = drop_toxic(
        make_corpus(spark, [*texts, f"{LONG_TEXT} grobwazzok", LONG_TEXT]),
        toxicity_model,
    )
    assert values(filtered_df, "doc_id") == [3, 5]


def test_toxicity_of_ambiguous_word_depends_on_frequency(spark):
    def make_text_with_insults(seed, length, num_insults):
        return " ".join(
            f"{random_text(seed + part, length // num_insults)} {INSULTS[0]}"
            for part in range(num_insults)
        )

    texts = [make_text_with_insults(10 * seed, 150, 6) for seed in range(40)]
    texts += [make_text_with_insults(seed, 150, 1) for seed in range(500, 520)] + [
        random_text(seed, 150) for seed in range(600, 800)
    ]
    model = fit_toxicity_model(
        make_corpus(spark, texts), make_labels(spark, [1] * 40 + [0] * 220)
    )
    sparse_insults = make_text_with_insults(3000, 30_000, 30)
    dense_insults = make_text_with_insults(4000, 400, 16)
    filtered_df = drop_toxic(
        make_corpus(
            spark,
            [sparse_insults, f"{sparse_insults} {dense_insults} {sparse_insults}"],
        ),
        model,
    )
    assert values(filtered_df, "doc_id") == [0]


@pytest.mark.parametrize("length", [0, 1, 200, 201, 1234])
def test_split_passages_preserves_words_and_balances_sizes(length):
    text = random_text(length, length).encode()
    passages = split_passages(text)
    sizes = [len(passage.split()) for passage in passages]
    assert b" ".join(passages) == text and max(sizes) <= min(200, min(sizes) + 1)


def test_loss_gradients_match_finite_differences():
    texts = [random_text(seed, 130 * seed).encode() for seed in range(5)]
    labels = np.array([0, 1, 0, 1, 0])
    vocabulary = Vocabulary(
        subwords,
        np.unique(np.concatenate([hashes for hashes, _ in subwords(texts)]))[::200],
    )
    bags = PassageBags.of(texts, vocabulary)
    rng = np.random.default_rng(5)
    parameters = [rng.normal(size=shape) for shape in ((len(vocabulary), 3), (3, 2), 2)]
    perturbations = [rng.normal(0, 1e-7, parameter.shape) for parameter in parameters]

    def loss(embeddings, output_weights, bias):
        logits = np.maximum.reduceat(
            (bags.means(embeddings) @ output_weights + bias) @ [-1, 1],
            bags.n_words.offsets[:-1],
        )
        return (
            np.logaddexp(0, (1 - 2 * labels) * logits).sum()
            + ((embeddings @ output_weights) ** 2).sum() / 20
        )

    gradients = loss_gradients(bags, labels, *parameters, penalty=0.1)
    expected = sum(map(np.vdot, gradients, perturbations))
    assert loss(*map(np.add, parameters, perturbations)) - loss(
        *parameters
    ) == pytest.approx(expected, rel=1e-4)


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, toxicity_model):
    documents = make_edge_case_corpus(spark)
    filtered_df = drop_toxic(documents, toxicity_model)
    assert filtered_df.columns == documents.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_fit_and_score_handle_edge_case_rows_and_labels(spark, fit):
    documents = make_edge_case_corpus(spark)
    model = fit(documents, make_labels(spark, [1, 0, 0, 1, 1, None, 7, 1]))
    scored = collect_by_id(documents.select("doc_id", score_text(model).alias("score")))
    assert (
        all(0 <= row["score"] <= 1 for row in scored.values())
        and scored[1]["score"] == scored[2]["score"]
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_fit_handles_empty_and_single_class_training_sets(spark, fit):
    documents = make_corpus(spark, [None, ""])
    assert fit(documents.limit(0), make_labels(spark, [])).scores([b"any text"]) == 0.5
    assert fit(documents, make_labels(spark, [0, 0])).scores([b"any text"]) < 0.5


def test_model_fit_without_labels_drops_no_rows(spark):
    documents = make_corpus(spark, ["one", "two"])
    assert (
        drop_toxic(
            documents, fit_toxicity_model(documents, make_labels(spark, []))
        ).count()
        == 2
    )


def test_training_sample_respects_row_and_byte_limits_and_deduplicates(spark):
    documents = make_corpus(spark, [f"{i:100}" for i in range(50)])
    labels = make_labels(spark, [0, 1] * 100)
    assert (
        TrainingSample.draw(
            documents, labels, max_rows=20, max_bytes=10_000, seed=0
        ).rows.count()
        == 20
    )
    sample = TrainingSample.draw(
        documents, labels, max_rows=20, max_bytes=1_050, seed=0
    )
    assert sample.rows.count() == sum(sample.class_sizes) == 10
    assert TrainingSample.draw(
        make_corpus(spark, ["copy"] * 50), labels, 20, 10_000, seed=0
    ).class_sizes == (0, 1)


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(3)
    has_feature = rng.random((80, 6)) < 0.5
    labels = (has_feature[:, 0] ^ (rng.random(80) < 0.1)).astype(int)
    bags = RaggedArray(
        np.nonzero(has_feature)[1], lengths_to_offsets(has_feature.sum(axis=1))
    )
    signs = 2.0 * labels - 1
    ratios = log_count_ratios(bags, labels, 6)
    counts = [1 + has_feature[labels == label].sum(axis=0) for label in (0, 1)]
    assert np.allclose(
        ratios, np.log(counts[1] / counts[1].sum() / counts[0] * counts[0].sum())
    )

    normalized = (
        has_feature
        * ratios
        / np.maximum(np.linalg.norm(has_feature * ratios, axis=1, keepdims=True), 1e-12)
    )
    design_matrix = np.c_[normalized, np.ones(80)]

    def loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - signs * (design_matrix @ weights), 0).sum()
        )

    solution = np.append(
        *dual_coordinate_descent(
            bags, ratios, signs, 1.0, seed=0, passes=2000, tolerance=1e-8
        )
    )
    assert all(
        loss(solution) <= loss(solution + perturbation)
        for perturbation in rng.normal(0, 0.01, (300, 7))
    )
