"""Compare lines that share a key, using a cheap prefilter followed by an edit distance check."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from glasshouse.llm.alignment import is_within_edit_distance
from glasshouse.llm.line_segments import EditLimit
from glasshouse.llm.words import to_code_points

# Below this many lines, comparing directly is cheaper than prefiltering.
_PREFILTER_THRESHOLD = 8


def find_first_similar_lines(
    lines: Sequence[str], is_segment: Sequence[bool], limit: EditLimit
) -> Iterator[tuple[int, int]]:
    """Yield (line index, index of its first match) for each line within the edit limit of an earlier line.

    A pair can be skipped if `is_segment` is false for both lines: if they are similar, they also share another key.
    """
    prefilter = (
        _CountFilter(lines, is_segment, limit)
        if len(lines) >= _PREFILTER_THRESHOLD
        else None
    )
    for later, line in enumerate(lines):
        for earlier in prefilter.plausible_before(later) if prefilter else range(later):
            max_edits = limit.edits(min(len(line), len(lines[earlier])))
            if abs(
                len(line) - len(lines[earlier])
            ) <= max_edits and is_within_edit_distance(line, lines[earlier], max_edits):
                yield later, earlier
                break


class _CountFilter:
    """Prune candidate pairs by comparing character unigram and bigram counts.

    A single edit changes at most two unigram counts and four bigram counts.
    """

    def __init__(
        self, lines: Sequence[str], is_segment: Sequence[bool], limit: EditLimit
    ):
        self._limit, self._is_segment = limit, is_segment
        self._lengths = np.array([len(line) for line in lines])
        counts = np.array([self._counts(to_code_points(line)) for line in lines])
        self._pairs = counts[:, :128]
        self._singles = counts[:, 128:]
        # The parity bits of the bigram counts fit in two 64-bit words and are enough to prune most pairs.
        self._odd = np.packbits(self._pairs & 1, axis=1).view(np.uint64)
        self._indexed, self._all = (
            (indices, self._odd[indices].T.copy())
            for indices in (np.flatnonzero(is_segment), np.arange(len(lines)))
        )

    def plausible_before(self, line_idx: int) -> Iterator[int]:
        """Yield the indices of earlier lines that pass the filter, in ascending order.

        Lines are scanned in growing batches because the caller stops at the first match.
        """
        max_edits, start = self._limit.edits(int(self._lengths[line_idx])), 0
        indices, parity_bits = (
            self._all if self._is_segment[line_idx] else self._indexed
        )
        n_earlier = indices.searchsorted(line_idx)
        while start < n_earlier:
            stop = min(8 * start + 1024, n_earlier)
            low, high = (
                np.bitwise_count(bits[start:stop] ^ query)
                for bits, query in zip(parity_bits, self._odd[line_idx])
            )
            candidates = indices[start + np.flatnonzero(low + high <= 4 * max_edits)]
            candidates = candidates[
                np.abs(self._lengths[candidates] - self._lengths[line_idx]) <= max_edits
            ]
            for counts, changes_per_edit in ((self._singles, 2), (self._pairs, 4)):
                l1_distance = (
                    np.abs(counts[candidates] - counts[line_idx])
                    .view(np.uint8)
                    .sum(axis=1, dtype=np.uint16)
                )
                candidates = candidates[l1_distance <= changes_per_edit * max_edits]
            yield from candidates.tolist()
            start = stop

    @staticmethod
    def _counts(code_points: np.ndarray) -> np.ndarray:
        """Return hashed bigram and unigram counts. Overflow is safe: it can only make lines look more similar."""
        bigram_bins = (
            code_points[:-1] * 0x9E3779B1 + code_points[1:]
        ) * 0x85EBCA6B >> 25
        return np.bincount(
            np.append(bigram_bins, 128 + code_points % 64), minlength=192
        ).astype(np.int8)
