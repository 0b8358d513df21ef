import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glasshouse.llm import line_dedup
from glasshouse.llm.jobs import deduplicated_lines
from glasshouse.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from glasshouse.llm.line_segments import (
    EditLimit,
    SegmentHasher,
    generate_probes,
    choose_selective_cuts,
)
from glasshouse.llm.tiles import compare_tiles
from tests.llm.support import (
    LONG_TEXT,
    make_corpus,
    edit_distance,
    apply_random_edits,
    make_edge_case_corpus,
    random_text,
    make_corpus_with_ids,
)
from tests.support import read_table_rows, values


def reference_duplicate_lines(texts):
    """Map each duplicate's (doc_id, line_no) to (exact, earlier location) by comparing it with all earlier lines of similar length."""
    first_seen = {}
    lines_by_length = defaultdict(list)
    duplicates = {}
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate((text or "").split("\n")):
            if line in first_seen:
                duplicates[doc_id, line_no] = (True, first_seen[line])
            elif line.strip():
                char_counts = Counter(line)
                near_matches = [
                    first_seen[candidate]
                    for length in range(len(line) - 3, len(line) + 4)
                    for candidate, candidate_counts in lines_by_length[length]
                    if (char_counts - candidate_counts).total() <= 3
                    and edit_distance(line, candidate)
                    <= min(3, len(line) // 16, length // 16)
                ]
                if near_matches:
                    duplicates[doc_id, line_no] = (False, min(near_matches))
                first_seen[line] = (doc_id, line_no)
                lines_by_length[len(line)].append((line, char_counts))
    return duplicates


def collect_duplicate_lines(documents):
    rows = values(
        find_duplicate_lines(documents), "doc_id", "line_no", "exact", "earlier"
    )
    return [
        ((doc_id, line_no), (exact, tuple(earlier.values())))
        for doc_id, line_no, exact, earlier in rows
    ]


def log_line(seed):
    """Return a synthetic log line with a random session ID."""
    return f"The gateway has closed the session {random.Random(seed).getrandbits(96):024x} as planned"


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(
    st.integers(2, 140), st.integers(1, 5), st.integers(2, 20), st.integers(0, 10**6)
)
def test_lines_within_edit_limit_share_a_key(
    length, max_edits, characters_per_edit, seed
):
    limit = EditLimit(max_edits, characters_per_edit)
    line = random_text(seed, 60)[:length]
    edited = "".join(apply_random_edits(line, limit.edits(length), seed, "x漢"))
    if 0 < edit_distance(line, edited) <= limit.edits(min(len(line), len(edited))):
        rows, keys, is_segment = SegmentHasher(limit)(sorted([line, edited], key=len))
        assert set(keys[(rows == 0) & is_segment]) & set(keys[rows == 1])


def test_sample_corpus_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    duplicates = reference_duplicate_lines(texts)
    assert {exact for exact, _ in duplicates.values()} == {True, False}
    expected = [
        (
            doc_id,
            text
            and "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in duplicates
            ),
        )
        for doc_id, text in sorted(texts.items())
    ]
    assert values(deduplicated_lines(spark, data_dir), "doc_id", "text") == expected


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_across_tiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("glasshouse.llm.line_dedup.TILE_LINES", 12)
    monkeypatch.setattr("glasshouse.llm.line_dedup._PACKET_BYTES", 2000)
    rng = random.Random(5)
    originals = [
        random_text(seed, 20)[:length]
        for seed, length in enumerate((5, 16, 33, 48, 64))
    ]
    lines = [
        "".join(apply_random_edits(rng.choice(originals), rng.randrange(5), seed))
        for seed in range(400)
    ]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, 400, 4)]
    assert collect_duplicate_lines(make_corpus(spark, texts)) == sorted(
        reference_duplicate_lines(dict(enumerate(texts))).items()
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=4), st.integers(0, 10**6))
def test_lines_within_edit_limit_share_a_segment_for_any_cut_points(inner_cuts, seed):
    line = random_text(seed, 20)[:30]
    shorter, longer = sorted(
        [line, "".join(apply_random_edits(line, len(inner_cuts), seed))], key=len
    )
    cuts = [0, *sorted(min(cut, len(shorter)) for cut in inner_cuts), len(shorter)]
    segments = {
        (segment, text)
        for segment, shift, text in generate_probes(shorter, cuts)
        if not shift
    }
    assert segments & {
        (segment, text) for segment, _, text in generate_probes(longer, cuts)
    }


def test_selective_cuts_split_variable_field_and_skip_variants_of_one_line():
    assert choose_selective_cuts(
        [log_line(seed) for seed in range(64)], EditLimit()
    ) == [0, 41, 47, 53, 70]
    assert (
        choose_selective_cuts(
            [f"{log_line(0)[:i]}#{log_line(0)[i + 1 :]}" for i in range(64)],
            EditLimit(),
        )
        == []
    )
    assert choose_selective_cuts([log_line(0)], EditLimit()) == []


@pytest.mark.usefixtures("as_if_large")
def test_resegmented_hot_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 10)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 12)
    lines = [log_line(seed) for seed in range(80)]
    lines += [
        "".join(apply_random_edits(log_line(seed // 2), seed % 5, seed, "x漢"))
        for seed in range(160)
    ]
    lines += [
        "".join(apply_random_edits(random_text(1, 20)[:50], seed % 4, seed))
        for seed in range(80)
    ]
    random.Random(1).shuffle(lines)
    assert collect_duplicate_lines(make_corpus(spark, lines)) == sorted(
        reference_duplicate_lines(dict(enumerate(lines))).items()
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    max_bucket_sizes = []

    def spy_compare_tiles(members, *args):
        max_bucket_sizes.append(max(values(members.groupBy("bucket").count(), "count")))
        return compare_tiles(members, *args)

    monkeypatch.setattr(line_dedup, "compare_tiles", spy_compare_tiles)
    texts = [
        "\n".join(map(log_line, range(20_000))),
        log_line(7).replace("closed", "Closed"),
    ]
    assert collect_duplicate_lines(make_corpus(spark, texts)) == [
        ((1, 0), (False, (0, 7)))
    ]
    assert max_bucket_sizes[0] < 10


def test_keeps_blank_and_distinct_short_lines_and_drops_long_near_duplicate(spark):
    long_line = LONG_TEXT.replace("\n", " ")[:100_000]
    texts = [f"Yes.\n\n \n{long_line}", f"No.\n\n \nYes.\nx{long_line}é\n"]
    assert values(drop_duplicate_lines(make_corpus(spark, texts))) == [
        (0, 4, 0, 0, texts[0]),
        (1, 6, 1, 1, "No.\n\n \n"),
    ]


def test_handles_edge_case_rows(spark):
    duplicate_id_df = make_corpus_with_ids(
        spark, [(5, "another text under the same id")]
    )
    deduplicated_df = drop_duplicate_lines(
        make_edge_case_corpus(spark).unionByName(
            duplicate_id_df, allowMissingColumns=True
        )
    )
    assert values(deduplicated_df, "doc_id", "n_lines", "text") == [
        (None, 1, random_text(1, 30)),
        (1, 0, None),
        (2, 1, ""),
        (4, 1, random_text(2, 30)),
        (4, 1, random_text(2, 30)),
        (5, 1, ""),
        (5, 1, "another text under the same id"),
        (6, 1, "?! \x00 ..."),
        (7, 1200, LONG_TEXT),
    ]
    assert drop_duplicate_lines(make_corpus(spark, [])).count() == 0
