from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from glasshouse.llm.jobs import duplicate_classes
from glasshouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from glasshouse.llm.order_minhash import OrderMinHash, hash_with_occurrence_index
from glasshouse.llm.shingle_similarity import parity_sketch, plausible_pairs
from tests.llm.support import (
    LONG_TEXT,
    make_corpus,
    edit_distance,
    apply_random_edits,
    make_edge_case_corpus,
    random_words,
    random_text,
    make_corpus_with_ids,
    words,
)
from tests.support import read_table_rows, values


def reference_clusters(texts):
    """Cluster documents by computing the full edit distance for every pair with enough shingles in common."""
    shingles = {
        doc_id: (
            [
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
            ]
            if tokens
            else [text or ""]
        )
        for doc_id, text in texts.items()
        for tokens in [words(text and text.lower())]
    }
    shingle_sets = {
        doc_id: set(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        left = shingles[left_id]
        right = shingles[right_id]
        max_edits = max(len(left), len(right)) // 5
        min_label, max_label = sorted([clusters[left_id], clusters[right_id]])
        lower_bound = max(
            len(shingle_sets[left_id] ^ shingle_sets[right_id]) / 2,
            abs(len(left) - len(right)),
        )
        if (
            min_label != max_label
            and lower_bound <= max_edits
            and (left == right or edit_distance(left, right) <= max_edits)
        ):
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return sorted(clusters.items())


def signature_agreement(left, right):
    sketcher = OrderMinHash(sketches=600)
    keys = sketcher.keys(
        sketcher.shingles([" ".join(text).encode() for text in (left, right)])
    )
    return np.mean(keys[0] == keys[1])


def test_signatures_are_sensitive_to_order_and_repetition():
    text = random_words(1, 2000)
    assert signature_agreement(text, text) == 1
    assert signature_agreement(text, apply_random_edits(text, 10, seed=1)) > 0.7
    assert signature_agreement(text, text[1000:] + text[:1000]) < 0.2
    assert signature_agreement(text[:50] * 2, text[:50] * 20) < 0.01


def test_prefilter_keeps_all_similar_cross_cluster_pairs_with_few_false_positives():
    pages = [random_words(1, 68), random_words(2, 17) * 4]
    texts = [
        " ".join(apply_random_edits(pages[seed % 2], seed % 5, seed)).encode()
        for seed in range(60)
    ]
    shingles = OrderMinHash().shingles(texts)
    clusters = [min(doc_id, 40) for doc_id in range(60)]
    sketches = [
        parity_sketch(hash_with_occurrence_index(shingles)[row]) for row in range(60)
    ]
    candidate_pairs = [
        tuple(sorted(pair))
        for pair in plausible_pairs(
            range(60), clusters, shingles.lengths, sketches, 0.8
        )
    ]
    similar_pairs = {
        (left, right)
        for left, right in combinations(range(60), 2)
        if clusters[left] != clusters[right]
        and edit_distance(shingles[left], shingles[right])
        <= max(shingles.lengths[[left, right]]) // 5
    }
    assert len(set(map(len, sketches))) == 2
    assert similar_pairs <= set(candidate_pairs) and len(set(candidate_pairs)) == len(
        candidate_pairs
    ) < 1.5 * len(similar_pairs)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert values(duplicate_classes(spark, data_dir)) == reference_clusters(texts)


@pytest.mark.usefixtures("as_if_large")
def test_hot_buckets_transitive_chains_and_boilerplate_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr("glasshouse.llm.near_duplicates.CROWD", 4)
    monkeypatch.setattr("glasshouse.llm.near_duplicates.TILE_SHINGLES", 400)
    page = random_words(1, 60)
    footer = random_words(2, 50)
    chain = [random_words(3, 70)]
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], 2, seed=step))
    variants = [apply_random_edits(page, seed % 5, seed) for seed in range(60)]
    with_footer = [
        random_words(100 + seed // 2, 5 + seed) + footer for seed in range(50)
    ]
    texts = [
        " ".join(text)
        for text in (*variants, *with_footer, *chain, page[30:] + page[:30])
    ]
    assert values(
        cluster_near_duplicates(make_corpus(spark, texts))
    ) == reference_clusters(dict(enumerate(texts)))


@pytest.mark.parametrize("crowd", [2, 1000])
def test_finds_duplicate_pair_when_neither_matches_bucket_representative(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr("glasshouse.llm.near_duplicates.CROWD", crowd)
    monkeypatch.setattr("glasshouse.llm.near_duplicates.TILE_SHINGLES", 200)
    footer = random_words(1, 100)
    sketcher = OrderMinHash(picks=1, sketches=1)
    texts = [
        " ".join([*random_words(10 + doc_id // 2, 40), *footer, f"end{doc_id}"])
        for doc_id in range(40)
    ]
    keys = sketcher.keys(sketcher.shingles([text.encode() for text in texts])).values
    assert np.unique(keys, return_counts=True)[1].max() > 20
    expected = [
        (doc_id, doc_id - doc_id % 2 * (keys[doc_id] == keys[doc_id - 1]))
        for doc_id in range(40)
    ]
    clusters_df = cluster_near_duplicates(make_corpus(spark, texts), sketcher=sketcher)
    assert values(clusters_df) == expected


def test_threshold_is_inclusive_and_duplicate_ids_appear_once(spark):
    first = random_words(1, 54)
    second = random_words(2, 54)
    texts = [
        first,
        [*first[:-10], *"abcdefghij"],
        second,
        [*second[:-11], *"abcdefghijk"],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (4, "HÉ, you!"),
        (5, "hé you"),
        (6, random_text(3, 9)),
        (6, random_text(4, 9)),
    ]
    assert values(
        cluster_near_duplicates(make_corpus_with_ids(spark, rows)), "class_id"
    ) == [0, 0, 2, 3, 4, 4, 6]


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_corpus(spark).unionByName(
        make_corpus_with_ids(spark, [(8, f"one {LONG_TEXT} more")]),
        allowMissingColumns=True,
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 4, 6, 7]
    assert drop_near_duplicates(documents.limit(0)).count() == 0
