"""A segment of a positional inverted index, holding the word positions for a few megabytes of documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

from glasshouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
    sorted_unique,
)

_PHRASE_BATCH_SIZE = 2**15
_CANDIDATES_AT_ONCE = 2**19
_SENTINEL_POSITION = 2**31


@dataclass(frozen=True)
class Phrases:
    """Phrase queries, where phrase i is `words[starts[i] : starts[i] + sizes[i]]` and each word is an index into `terms`.

    Phrases may overlap, and a segment has to look up each term only once.
    """

    terms: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def without(
        self, is_missing: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and words of phrases with no missing term, in batches of equal phrase length."""
        missing_prefix_sum = lengths_to_offsets(is_missing[self.words])
        has_all_terms = (
            missing_prefix_sum[self.starts + self.sizes]
            == missing_prefix_sum[self.starts]
        )
        for size in sorted_unique(self.sizes[has_all_terms]):
            phrase_ids = np.flatnonzero(has_all_terms & (self.sizes == size))
            for batch_ids in np.array_split(
                phrase_ids, len(phrase_ids) // _PHRASE_BATCH_SIZE + 1
            ):
                yield batch_ids, self.words[
                    self.starts[batch_ids, None] + np.arange(size)
                ]


@dataclass(frozen=True)
class Postings:
    """Sorted term hashes, each with an ascending posting list. Positions are numbered consecutively across documents."""

    terms: np.ndarray
    positions: RaggedArray
    document_offsets: np.ndarray

    @classmethod
    def of(cls, words: RaggedArray) -> Postings:
        positions = np.argsort(words.values, kind="stable")
        sorted_hashes = words.values[positions]
        run_starts = find_run_starts(sorted_hashes)
        return cls(
            sorted_hashes[run_starts],
            RaggedArray(positions, np.append(run_starts, len(positions))),
            words.offsets,
        )

    @classmethod
    def unpack(
        cls, doc_lengths: np.ndarray, terms: bytes, counts: bytes, gaps: bytes
    ) -> Postings:
        positions = RaggedArray(
            np.cumsum(_unpacked(gaps), dtype=np.int64),
            lengths_to_offsets(_unpacked(counts)),
        )
        return cls(
            np.frombuffer(terms, "<u8"), positions, lengths_to_offsets(doc_lengths)
        )

    def pack(self) -> tuple[bytes, bytes, bytes]:
        gaps = np.diff(self.positions.values, prepend=0)
        return (
            self.terms.astype("<u8").tobytes(),
            _byte_shuffle(self.positions.lengths),
            _byte_shuffle(gaps),
        )

    def find(
        self, phrases: Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find all in-order matches of each phrase within a document, allowing at most `slop` intervening words.

        Yields arrays of phrase indices, first positions and last positions. Candidate starts come from
        the phrase's rarest term, and the remaining posting lists are intersected from shortest to longest.
        """
        if not len(self.terms):
            return
        term_ids = np.minimum(
            np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1
        )
        counts = np.where(
            self.terms[term_ids] == phrases.terms, self.positions.lengths[term_ids], 0
        )
        keys = np.append(
            self.positions.rows << 32 | self.positions.values, np.iinfo(np.int64).max
        )
        for phrase_ids, words in phrases.without(counts == 0):
            for chunk in chunk_by_size(
                counts[words].min(axis=1) * (slop + 1), _CANDIDATES_AT_ONCE
            ):
                rows, first_positions, last_positions = self._intersect(
                    keys, term_ids[words[chunk]], counts[words[chunk]], slop
                )
                yield phrase_ids[chunk][rows], first_positions, last_positions

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_offsets, positions, "right") - 1

    def _intersect(
        self, keys: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def next_position(term_id: np.ndarray, min_position: np.ndarray) -> np.ndarray:
            return np.minimum(
                keys[np.searchsorted(keys, (term_id << 32) + min_position)]
                - (term_id << 32),
                _SENTINEL_POSITION,
            )

        rarest_first = np.argsort(counts, axis=1)
        anchors = self.positions.take(
            term_ids[np.arange(len(term_ids)), rarest_first[:, 0]]
        )
        min_starts = anchors.values - rarest_first[anchors.rows, 0] - slop
        starts = concat_ranges(min_starts, np.full(len(min_starts), slop + 1))
        candidates = sorted_unique(
            (np.repeat(anchors.rows, slop + 1) << 32 | starts)[starts >= 0]
        )
        rows = candidates >> 32
        starts = candidates & 0xFFFFFFFF
        for offsets in rarest_first.T[1:]:
            expected = starts + offsets[rows]
            is_within_slop = (
                next_position(term_ids[rows, offsets[rows]], expected)
                <= expected + slop
            )
            rows = rows[is_within_slop]
            starts = starts[is_within_slop]

        # Every term is now within `slop` of its expected position. Scan them in order to find where the match ends.
        first_positions = last_positions = next_position(term_ids[rows, 0], starts)
        for column in term_ids.T[1:]:
            last_positions = next_position(column[rows], last_positions + 1)
        is_match = (first_positions == starts) & (
            last_positions - first_positions < term_ids.shape[1] + slop
        )
        is_match &= self.document_of(first_positions) == self.document_of(
            last_positions
        )
        return rows[is_match], first_positions[is_match], last_positions[is_match]


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress int32 values. Grouping bytes by significance makes small values compress well."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.copy(), 1
    )


def _unpacked(compressed: bytes) -> np.ndarray:
    return (
        np.stack(
            np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1),
            axis=1,
        )
        .view("<i4")
        .ravel()
    )
