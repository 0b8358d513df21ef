import math

import numpy as np
import pyarrow as pa
import pytest

from glasshouse.llm import inner_products
from glasshouse.llm.inner_products import (
    ProjectedVectors,
    compute_principal_directions,
    search_block,
    top_inner_products,
)
from glasshouse.llm.jobs import nearest_embeddings
from tests.llm.support import run_sql
from tests.support import assert_same_rows, records, values


def make_vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, vector array<{element_type}>"
    ).selectExpr("*", "'x' AS score")


def reference_top_k(queries, candidates, k):
    results = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(x * y for x, y in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates.items()
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


def test_sample_embeddings_match_reference_sql(spark, data_dir):
    assert_same_rows(
        records(nearest_embeddings(spark, data_dir)),
        run_sql(data_dir, "nearest_embeddings"),
    )


def test_multi_block_search_with_ties_and_hot_vector_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(inner_products, "_MAX_MARKS", 4)
    monkeypatch.setattr(inner_products, "_QUERIES_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (600, 8)) * rng.integers(0, 30, (600, 1))
    matrix[::3] = matrix[1]
    candidates = dict(enumerate(matrix.tolist(), start=-300))
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 10 == 0
    }
    result_df = top_inner_products(
        make_vectors(spark, queries.items()),
        make_vectors(spark, candidates.items()),
        7,
        block_numbers=8 * 50,
    )
    assert values(result_df) == reference_top_k(queries, candidates, 7)


def test_handles_edge_case_vectors(spark):
    valid_vectors = {1: [0.5, 2.0], 2: [-1.0], 3: [], 4: [0.25, -1.0, 8.0]}
    ignored_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
        (1, [0.5, 2.0]),
    ]
    df = make_vectors(spark, [*valid_vectors.items(), *ignored_rows], "double")
    assert values(top_inner_products(df, df)) == reference_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert (
        top_inner_products(df, df.limit(0)).count()
        == top_inner_products(df.limit(0), df).count()
        == 0
    )


def test_int64_scores_are_exact_and_saturate_on_overflow(spark):
    candidates = make_vectors(
        spark, [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**40, 0]), (4, [-(2**40), 0])]
    )
    result_df = top_inner_products(make_vectors(spark, [(0, [2**31, 1])]), candidates)
    assert values(result_df, "rank", "score") == [
        (1, 2**63 - 1),
        (2, 2**62 + 2),
        (3, 2**62 + 1),
        (4, -(2**63)),
    ]


@pytest.mark.parametrize("length_spread", [0, 1])
def test_pruning_skips_most_inner_products(monkeypatch, length_spread):
    rng = np.random.default_rng(2)
    rotation, _ = np.linalg.qr(rng.normal(size=(32, 32)))
    matrix = rng.normal(size=(4000, 32)) / np.arange(1, 33) ** 1.5 @ rotation
    norms = np.sort(rng.lognormal(0, length_spread, 4000))[::-1]
    matrix *= (norms / np.linalg.norm(matrix, axis=1))[:, None]
    table = pa.table({"vec_id": range(4000), "vector": list(matrix), "length": norms})
    basis = compute_principal_directions(matrix)
    product_counts = []
    original_products = inner_products._products
    monkeypatch.setattr(
        inner_products,
        "_products",
        lambda *args: product_counts.append(len(args[0])) or original_products(*args),
    )
    result = search_block(
        ProjectedVectors.of(table[:50], basis),
        ProjectedVectors.of(table, basis),
        np.full(50, -np.inf),
        5,
        False,
    )
    assert (
        result["vec_id"].to_pylist()
        == np.argsort(-matrix[:50] @ matrix.T)[:, :5].ravel().tolist()
    )
    assert sum(product_counts) < 0.3 * 50 * 4000
