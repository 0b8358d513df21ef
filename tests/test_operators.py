"""Compare the operators with brute-force references on the code paths for small and for large, skewed inputs."""

import random
import re
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from glasshouse.operators import ordered
from glasshouse.operators.distributions import (
    bin_number,
    compute_box_plot_stats,
    compute_equal_width_edges,
)
from glasshouse.operators.graphs import find_roots, connected_components
from glasshouse.operators.latest import latest_per_key
from glasshouse.operators.lookup import (
    estimate_size_bytes,
    join_lookup,
    join_many_to_many,
)
from glasshouse.operators.shapes import union_all
from glasshouse.operators.similarity import expand_to_member_pairs, find_similar_texts
from glasshouse.operators.spelling import join_within_edit_distance
from glasshouse.scratch import materialize
from tests.plain.catalog import edit_distance
from tests.support import get_physical_plan, values


@pytest.fixture(params=["small", "large"])
def table(request, spark):
    """Return a factory for materialized DataFrames. Each test runs in both small-input and large-input mode."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(table, how):
    df = table(
        ((index, [None, "hot", f"key {index % 7}"][index % 3]) for index in range(90)),
        "id int, key string",
    )
    lookup_df = table(
        [("hot", 1), ("hot", 2), ("key 1", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    expected_df = df.join(lookup_df, "key", how)
    assert values(
        join_lookup(df, lookup_df, ["key"], how, spread_by=["id"]), *expected_df.columns
    ) == values(expected_df)


@pytest.mark.parametrize("hot_key", [None, 0])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_large, without_coalescing, hot_key
):
    df = spark.range(800).withColumn(
        "key", F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    )
    joined_df = join_lookup(
        df,
        spark.range(800).toDF("key").withColumn("found", F.lit(1)),
        ["key"],
        spread_by=["id"],
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in values(
            joined_df.withColumn("task", F.spark_partition_id()), "task", "found"
        )
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 200


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(100_000).selectExpr(
            "id AS key", "array_repeat('Bedrijfsnaam', 22) AS header"
        )
    )
    df = materialize(
        spark.range(1_000_000).selectExpr("id % 1000 AS key", "id % 7 AS id")
    )
    assert estimate_size_bytes(lookup_df) < 2**20
    joined_df = join_lookup(
        df, lookup_df, ["key"], "inner", spread_by=["id"], stored=True
    ).agg(F.sum(F.size("header")))
    assert joined_df.collect() == [(22_000_000,)]
    assert not re.search(r"BroadcastHashJoin \[key", get_physical_plan(joined_df))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_native_join(table, how):
    left_df, right_df = (
        table(
            (
                (index, [None, "hot", f"key {index % num_keys}"][index % 3])
                for index in range(60)
            ),
            f"{column_name} int, key string",
        )
        for column_name, num_keys in (("id", 7), ("found", 4))
    )
    assert values(
        join_many_to_many(left_df, right_df, ["key"], how, spread_by=["id"])
    ) == values(left_df.join(right_df, "key", how))


def test_window_columns_match_native_window_functions(table):
    rng = random.Random(3)
    df = table(
        (
            (
                rng.choice([None, "hot", "hot", f"key {index % 40}"]),
                rng.choice([None, 1, 2]),
                index,
                value,
            )
            for index, value in enumerate(rng.choices([None] * 12 + [1, 2, 5], k=400))
        ),
        "key string, coarse int, fine int, value int",
    )
    window = Window.partitionBy("key").orderBy("coarse", "fine")
    expected_df = df.select(
        "*",
        F.row_number().over(window).alias("place"),
        F.coalesce(F.sum("value").over(window), F.lit(0)).alias("so_far"),
        F.sum("value").over(Window.partitionBy("key")).alias("total"),
        F.lag(F.struct("value")).over(window).alias("before"),
        F.lead(F.struct("value")).over(window).alias("after"),
        F.last("value", ignorenulls=True).over(window).alias("known"),
    )
    actual_df = ordered.with_window_columns(
        df,
        ["key"],
        ["coarse", "fine"],
        place=ordered.row_position(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        before=ordered.lag_values("value"),
        after=ordered.lead_values("value"),
        known=ordered.forward_fill("value"),
    )
    assert values(actual_df) == values(expected_df)


def test_row_number_distributes_large_group_across_partitions(
    spark, as_if_large, without_coalescing
):
    numbered_df = ordered.with_row_number(
        spark.range(800).withColumn("key", F.col("id") < 0), ["key"], [-F.col("id")]
    )
    rows = values(
        numbered_df.withColumn("task", F.spark_partition_id()), "position", "id", "task"
    )
    assert [(position, row_id) for position, row_id, _ in rows] == [
        (position, 800 - position) for position in range(1, 801)
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 250


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    after_shuffle, before_shuffle = get_physical_plan(
        latest_per_key(df, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_find_roots_handles_long_chains_missing_parents_and_cycles(table):
    chain = [(node, node - 1 if node else None) for node in range(40)]
    dangling_and_cyclic_edges = [
        (50, 99),
        (51, 50),
        (60, 61),
        (61, 60),
        (62, 61),
        (70, 70),
    ]
    roots_df = find_roots(
        table(
            (
                (node, parent, str(node))
                for node, parent in chain + dangling_and_cyclic_edges
            ),
            "node int, parent int, path string",
        )
    )
    assert values(roots_df, "node", "outcome", "top", "depth", "path") == [
        *(
            (node, "root", 0, node, "/".join(map(str, range(node + 1))))
            for node in range(40)
        ),
        (50, "dangling", 50, 0, "50"),
        (51, "dangling", 50, 1, "50/51"),
        *((node, "cycle", None, None, None) for node in (60, 61, 62, 70)),
    ]


def test_connected_components_on_random_chain_and_star_graphs(table):
    chain = random.Random(4).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 30)] + [
        (node, 100) for node in [*range(101, 130), 199]
    ]
    assert values(connected_components(table(edges, "node int, other int"))) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_matches_brute_force_jaccard(table, threshold):
    rng = random.Random(5)
    prefixes = ["", "kwekerij", "handelskwekerijdeberg"]
    texts = {
        rng.choice(prefixes) + "".join(rng.choices("abc", k=rng.randint(3, 7)))
        for _ in range(150)
    }
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(texts), 2)
    )
    actual = values(find_similar_texts(table(zip(texts), "text string"), threshold))
    assert sorted((*sorted(pair), score) for *pair, score in actual) == [
        row for row in scored_pairs if row[2] >= threshold
    ]


def test_expand_to_member_pairs_returns_each_pair_once(table):
    members_df = table(
        ((index, "common" if index < 10 else "rare") for index in range(12)),
        "id int, text string",
    )
    text_pairs_df = table(
        [("common", "common", 1.0), ("rare", "common", 0.9)],
        "text_a string, text_b string, similarity double",
    )
    expected = [
        (a, b, 1.0 if b < 10 else 0.9) for a, b in combinations(range(12), 2) if a < 10
    ]
    assert values(expand_to_member_pairs(members_df, text_pairs_df)) == expected


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    words, terms = (
        {"".join(rng.choices("abÉ", k=rng.randint(1, 9))) for _ in range(120)}
        for _ in range(2)
    )
    matches_df = join_within_edit_distance(
        spark.createDataFrame(zip(words), "word string"),
        spark.createDataFrame(zip(terms), "term string"),
        limit,
    )
    all_pairs = (
        (word, term, edit_distance(word, term)) for word in words for term in terms
    )
    assert set(values(matches_df)) == {pair for pair in all_pairs if pair[2] <= limit}


@pytest.mark.parametrize(
    "sample", [[tenths / 10 for tenths in range(-7, 84)], [5.0, 5.0], []]
)
def test_histogram_matches_numpy(spark, sample):
    df = spark.createDataFrame(zip([*sample, None]), "value double")
    value_col = F.col("value")
    expected_counts, expected_edges = np.histogram(sample, bins=30)
    edges = compute_equal_width_edges(df, value_col, 30)
    bin_counts = Counter(
        values(df.select(bin_number(value_col, edges).alias("bin")), "bin")
    )
    assert edges == expected_edges.tolist()
    assert [bin_counts[bin_no] for bin_no in range(1, 31)] == expected_counts.tolist()


def test_box_plot_stats_match_numpy(table):
    rng = random.Random(6)
    samples = {
        size: [int(rng.paretovariate(1.5) * 10) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 200)
    }
    samples[0] = [2, 2, 2, 4, 4, 4, 4, 7, 8]
    frequencies = (
        (key, Decimal(value), count)
        for key, sample in samples.items()
        for value, count in Counter(sample).items()
    )
    expected = []
    for key, sample in sorted(samples.items()):
        q1, median, q3 = np.percentile(sample, [25, 50, 75]).tolist()
        inliers = [
            value
            for value in sample
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        expected.append(
            (
                key,
                len(sample),
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                len(sample) - len(inliers),
            )
        )
    assert (
        values(
            compute_box_plot_stats(
                table(frequencies, "key int, value decimal(18,2), count bigint"), "key"
            )
        )
        == expected
    )


def test_union_matches_columns_by_name(spark):
    assert values(
        union_all([spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 3 b, 4 c")])
    ) == [
        (None, 3, 4),
        (1, 2, None),
    ]
    with pytest.raises(ValueError, match="nothing to unite"):
        union_all([])
