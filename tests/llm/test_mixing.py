import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from glasshouse.llm.apportionment import allocate_sainte_lague
from glasshouse.llm.jobs import source_mix
from glasshouse.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    mix_documents,
)
from tests.llm.support import collect_by_id, make_edge_case_corpus
from tests.support import (
    get_physical_plan,
    recorded_plans,
    records,
    read_table_rows,
    values,
)


def reference_apportionment(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
            )
        ] += 1
    return allocated


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in weights
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped, weights = capped | newly_capped, {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_mix_meets_targets(rows):
    sizes, sampled_tokens = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert dict(sampled_tokens) == pytest.approx(targets, rel=0.01)


def test_sainte_lague_quotas_match_sequential_allocation(spark):
    rng = random.Random(6)
    elections = [
        (
            [
                rng.choice([1, 3, 5, 15, rng.randint(1, 5000)])
                for _ in range(rng.randint(1, 25))
            ],
            seats,
        )
        for seats in (*range(40), 500, 1001)
    ]
    rows = [
        (election_id, *party, seats)
        for election_id, (votes, seats) in enumerate(elections)
        for party in enumerate(votes)
    ]
    parties = spark.createDataFrame(
        rows, "election int, party int, votes long, seats long"
    )
    quotas = [
        quota
        for *_, quota in values(allocate_sainte_lague(parties, ["election"], "party"))
    ]
    assert quotas == [
        allocated
        for election in elections
        for allocated in reference_apportionment(*election)
    ]


def test_sample_corpus_mix_meets_targets_using_native_operators(spark, data_dir):
    with recorded_plans(spark) as plans:
        mix_df = source_mix(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(mix_df)]),
    )
    actual = collect_by_id(mix_df)
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in read_table_rows(data_dir, "documents")
    }
    assert {doc_id: row["size"] for doc_id, row in actual.items()} == sizes
    assert_mix_meets_targets(actual.values())


@pytest.mark.usefixtures("as_if_large")
def test_sharded_mix_with_skewed_source_is_independent_of_partitioning(spark):
    rng = random.Random(7)
    sources = ["B", "a", "a", "a", "é", "\uffff", "\U0001f600", None]
    rows = [(doc_id, rng.choice(sources), rng.randrange(400)) for doc_id in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    weights = assign_cyclic_weights(documents, (5, 2, 1))

    def collect_mix(df, seed):
        mix_df = mix_sources(
            df,
            weights,
            F.col("tokens"),
            MixConfig(block_tokens=32, shard_tokens=20_000, seed=seed),
        )
        return collect_by_id(mix_df.select("document.*", "*").drop("document"))

    mix = collect_mix(documents, 0)
    assert_mix_meets_targets(mix.values())
    for row in mix.values():
        assert row["taken"] == sum(
            (span["end"] - span["start"]) * span["times"] for span in row["spans"]
        )
    whole_document_tokens = sum(row["copies"] * row["size"] for row in mix.values())
    assert whole_document_tokens == pytest.approx(
        1.5 * sum(size for *_, size in rows), rel=0.03
    )
    assert collect_mix(documents.repartition(5), 0) == mix != collect_mix(documents, 1)


def test_source_with_zero_or_missing_weight_is_not_sampled(spark):
    rows = [(1, "a", 10), (2, "b", 10), (3, "c", 10), (4, "a", None)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, n int")
    weights = spark.createDataFrame(
        [("a", 0.1), ("b", 0.0), ("unknown", 9.0)], "source string, weight double"
    )
    mix = records(
        mix_sources(documents, weights, F.col("n")).orderBy("document.doc_id")
    )
    assert [(row["target"], row["taken"]) for row in mix] == [
        (20, 20),
        (0, 0),
        (0, 0),
        (20, 0),
    ]


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_corpus(spark)
    weights = assign_cyclic_weights(documents, (5, 2, 1))
    mixed_df = mix_documents(documents, weights, MixConfig(budget=2))
    assert mixed_df.columns == documents.columns
    assert values(mixed_df, "doc_id") == [None, None, 4, 4, 4, 4, 5, 5, 6, 6, 7, 7]
    assert mix_documents(documents.limit(0), weights.limit(0)).count() == 0
    assert mix_documents(documents.where("doc_id < 3"), weights).count() == 0
