import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from glasshouse.llm.alignment import is_within_edit_distance
from glasshouse.llm.arrays import chunk_by_size
from glasshouse.llm.words import hash_ngrams, hash_words
from tests.llm.support import edit_distance, words

thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@thorough_settings
@given(
    st.lists(
        st.text("aAbZ9 _.\n\x00éÉ漢", max_size=40)
        | st.text("aAb", min_size=30, max_size=36),
        max_size=5,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words([text.encode() for text in texts])
    expected_words = [word for text in texts for word in words(text)]
    assert hashes.lengths.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(expected_words))
        == len(set(hashes.values))
        == len(set(zip(expected_words, hashes.values)))
    )


def test_word_hash_depends_on_every_byte():
    variants = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(hash_words(variants).values)) == len(variants)


def test_ngrams_do_not_cross_text_boundaries():
    texts = [b"a b c d", b"", b"b c", b"d", b"b c d", b"b c"]
    assert hash_ngrams(hash_words(texts), 3).lengths.tolist() == [2, 0, 0, 0, 1, 0]
    ngrams = hash_ngrams(hash_words(texts), 3, keep_short=True)
    assert ngrams.lengths.tolist() == [2, 0, 1, 1, 1, 1]
    assert ngrams[0][1] == ngrams[4][0] != ngrams[2][0] == ngrams[5][0]


@thorough_settings
@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_banded_edit_distance_matches_reference(left, right):
    distance = edit_distance(left, right)
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


def test_finds_alignment_far_from_diagonal():
    shared = list(range(1000))
    left = [*range(-300, 0), *shared]
    right = [*shared, *range(2000, 2300)]
    assert is_within_edit_distance(left, right, 600) and not is_within_edit_distance(
        left, right, 599
    )


def test_chunks_cover_all_items_and_isolate_oversized_item():
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
