import pytest

from glasshouse.llm.jobs import license_labels
from glasshouse.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from glasshouse.llm.licenses import scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    random_words,
    run_sql,
)
from tests.support import assert_same_rows, records, values


def find_license_spans(spark, texts, templates):
    templates = [LicenseTemplate("x", " ".join(text)) for text in templates]
    results = collect_by_id(
        scan_licenses(make_corpus(spark, map(" ".join, texts)), templates)
    )
    return [
        [
            (match["start"], match["end"], match["coverage"])
            for match in results[doc_id]["matches"]
        ]
        for doc_id in range(len(texts))
    ]


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    result_df = license_labels(spark, data_dir)
    assert_same_rows(
        records(result_df.drop("labels", "score")),
        run_sql(data_dir, "license_phrase_places"),
    )
    distinct_results = set(values(result_df, "base_labels", "labels", "score"))
    assert {("", "", 0), ("mit", "mit", 1), ("", "gpl", 1)} <= distinct_results
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")}
        for base_labels, labels, _ in distinct_results
    )


def test_neighbouring_diagonals_are_merged_and_verified(spark):
    notice = random_words(1, 40)
    shifted = [*notice[:10], "x", "y", *notice[10:25], *notice[26:]]
    shuffled = [
        word
        for start in range(0, 40, 8)
        for word in notice[start + 4 : start + 8] + notice[start : start + 4]
    ]
    interrupted = [*notice[:20], *random_words(2, 9), *notice[20:]]
    texts = [
        ["a", *shifted],
        [*shifted, *shifted],
        notice[:32],
        notice[:31],
        interrupted,
        shuffled,
    ]
    assert find_license_spans(spark, texts, [notice]) == [
        [(1, 42, 39 / 41)],
        [(0, 41, 39 / 41), (41, 82, 39 / 41)],
        [(0, 32, 0.8)],
        [],
        [],
        [],
    ]


def test_reports_adjacent_and_overlapping_exact_matches(spark):
    assert find_license_spans(spark, ["abcabc", "xyxyxy"], ["abc", "xyxy"]) == [
        [(0, 3, 1), (3, 6, 1)],
        [(0, 4, 1), (2, 6, 1)],
    ]


def test_finds_commented_and_edited_notice_at_end_of_long_text(spark):
    [notice] = [
        template.text for template in LICENSE_NOTICES if template.label == "mit"
    ]
    text = (
        LONG_TEXT
        + "\n# "
        + notice.upper().replace(", ", ",\n# ").replace("ANY PERSON", "ANYONE")
    )
    [[match]] = values(scan_licenses(make_corpus(spark, [text])), "matches")
    assert (match["label"], match["start"]) == ("mit", 120_000) and 0.9 < match[
        "coverage"
    ] < 1


def test_handles_edge_case_rows(spark):
    scanned_df = scan_licenses(
        make_edge_case_corpus(spark),
        [LicenseTemplate("x", " ".join(random_words(2, 5)))],
    )
    assert values(scanned_df.selectExpr("doc_id", "n_words", "size(matches) AS n")) == [
        (None, 30, 0),
        (1, 0, 0),
        (2, 0, 0),
        (4, 30, 1),
        (4, 30, 1),
        (5, 30, 1),
        (6, 0, 0),
        (7, 120_000, 0),
    ]
    assert scan_licenses(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(make_corpus(spark, []), [LicenseTemplate("x", "too short")])
