import random
from itertools import combinations

from glasshouse.llm.decontamination import (
    PhraseIndex,
    measure_contamination,
    drop_contaminated,
)
from glasshouse.llm.jobs import benchmark_overlap
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    random_words,
    run_sql,
    random_text,
    words,
)
from tests.support import assert_same_rows, recorded_plans, records, values


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def reference_hits(text, items, window_size, slop):
    """Return the number of words covered by matches and the matched item IDs, by brute force over word positions."""
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words(item)
        for window in {
            tuple(item[start : start + window_size])
            for start in range(max(len(item) - window_size + 1, 1))
        } - {()}:
            for first in range(len(doc_words)):
                for rest in combinations(
                    range(first + 1, min(first + len(window) + slop, len(doc_words))),
                    len(window) - 1,
                ):
                    if (
                        tuple(doc_words[position] for position in (first, *rest))
                        == window
                    ):
                        hit_positions.update(range(first, max(rest, default=first) + 1))
                        matched_ids.add(str(item_id))
                        break
    return len(hit_positions), sorted(matched_ids)


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    actual = records(benchmark_overlap(spark, data_dir).drop("n_near"))
    assert any(row["contaminated"] for row in actual)
    assert_same_rows(actual, run_sql(data_dir, "benchmark_overlap"))


def test_phrase_and_proximity_search_match_brute_force_across_segments_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("glasshouse.llm.decontamination.SEGMENT_BYTES", 300)
    monkeypatch.setattr("glasshouse.llm.decontamination.BLOCK_BYTES", 60)
    monkeypatch.setattr("glasshouse.llm.postings._CANDIDATES_AT_ONCE", 200)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("aaBbcdé", k=rng.randrange(40))) for _ in range(60)]
    items = [
        (item_id, ", ".join(rng.choices("abcdé", k=item_id % 8)))
        for item_id in range(2, 14)
    ]
    index = PhraseIndex.build(make_corpus(spark, texts))
    actual = collect_by_id(
        measure_contamination(
            index, make_benchmark(spark, items), window_words=4, slop=2
        )
    )
    for doc_id, text in enumerate(texts):
        assert (actual[doc_id]["n_hit"], actual[doc_id]["item_ids"]) == reference_hits(
            text, items, 4, 0
        )
        assert actual[doc_id]["n_near"] == reference_hits(text, items, 4, 2)[0]


def test_index_builds_without_shuffle_and_returns_spans_after_reload(spark, tmp_path):
    item = random_words(1, 15)
    texts = [["x", *item], [*item[:7], "extra", *item[7:]], item[:8], item[8:]]
    with recorded_plans(spark) as plans:
        PhraseIndex.build(
            make_corpus(spark, map(" ".join, texts))
        ).segments.write.parquet(f"{tmp_path}/index")
    assert not any("Exchange" in plan for plan in plans)
    index = PhraseIndex(spark.read.parquet(f"{tmp_path}/index"))
    matches = index.matches(make_benchmark(spark, [(9, " ".join(item))]), slop=1)
    assert values(matches.drop("segment", "row")) == [
        (0, "9", True, 1, 16),
        (1, "9", False, 0, 16),
    ]


def test_contamination_threshold_is_five_percent_inclusive(spark):
    item = random_text(1, 13)
    documents = make_corpus(
        spark, [f"{item} {random_text(2, 247)}", f"{item} {random_text(2, 248)}"]
    )
    assert values(
        drop_contaminated(documents, make_benchmark(spark, [(1, item)])), "doc_id"
    ) == [1]


def test_handles_edge_case_rows_and_benchmark_items(spark):
    documents = make_edge_case_corpus(spark)
    suffix = " ".join(words(LONG_TEXT)[-20:])
    items = make_benchmark(
        spark,
        [
            (None, random_text(1, 30)),
            (1, None),
            (2, "..."),
            (10, suffix),
            (10, suffix),
            (9, suffix),
        ],
    )
    report = measure_contamination(PhraseIndex.build(documents), items)
    assert values(report.filter("n_hit > 0"), "doc_id", "n_hit", "item_ids") == [
        (None, 30, []),
        (7, 20, ["10", "9"]),
    ]
    assert values(report, "n_words") == [0, 0, 0, 30, 30, 30, 30, 120_000]
    filtered_df = drop_contaminated(documents, items)
    assert filtered_df.columns == documents.columns and values(
        filtered_df, "doc_id"
    ) == [1, 2, 4, 4, 5, 6, 7]
    assert drop_contaminated(documents, items.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert drop_contaminated(documents.limit(0), items).count() == 0
