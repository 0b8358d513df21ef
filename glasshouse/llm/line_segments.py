"""Generate join keys for a partition-based edit distance join (Pass-Join, Li et al. 2011).

If a line is split into k + 1 segments, k edits leave at least one segment unchanged, so any similar
line contains that segment at a nearby offset. Lines of similar length use the same segment boundaries,
so a single probe covers all the lengths a matching line could have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from glasshouse.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64
from glasshouse.llm.words import HASH_BASE, to_code_points

# Re-segmenting an oversized bucket is only worth the extra keys if less than this fraction of its pairs remains.
_MAX_SURVIVING_PAIR_FRACTION = 1 / 8


@dataclass(frozen=True)
class EditLimit:
    """Edit distance threshold for near-duplicate lines.

    Allows at most `max_edits` edits, and at most one edit per `characters_per_edit` characters of the
    shorter line. The second limit prevents short lines such as 'Yes.' and 'No.' from matching.
    """

    max_edits: int = 3
    characters_per_edit: int = 16

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.characters_per_edit < 2:
            raise ValueError(
                "max_edits must be 0 or more, and characters_per_edit 2 or more"
            )

    def edits(self, shorter_length: int) -> int:
        return min(self.max_edits, shorter_length // self.characters_per_edit)

    def substrings(self, length: int) -> list[tuple[int, int, int, bool]]:
        """Return (start, size, index_id, is_segment) for each substring that a line of this length indexes or probes.

        A line only probes for matches of equal or shorter length.
        """
        segment_flags: dict[tuple[int, int, int], bool] = {}
        for shorter_length in range(max(length - self.max_edits, 1), length + 1):
            edits = self.edits(shorter_length)
            length_diff = length - shorter_length
            if edits < max(length_diff, 1):
                continue
            rounded_length = _round_down_length(shorter_length)
            size = rounded_length // (edits + 1)
            for segment in range(edits + 1):
                index_id = (rounded_length * (self.max_edits + 1) + edits) * (
                    self.max_edits + 1
                ) + segment
                for shift in _shift_range(segment, edits, length_diff):
                    start = segment * size + shift
                    if 0 <= start <= length - size:
                        segment_flags[start, size, index_id] = (
                            segment_flags.get((start, size, index_id))
                            or length_diff == shift == 0
                        )
        return [
            (*substring, is_segment) for substring, is_segment in segment_flags.items()
        ]


class SegmentHasher:
    """Hash the substrings specified by `EditLimit.substrings` for a batch of lines."""

    def __init__(self, limit: EditLimit):
        self._limit = limit
        self._plans: dict[int, np.ndarray] = {}
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, lines: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each substring's line index, its key, and whether it is a segment of that line."""
        lengths = [len(line) for line in lines]
        for length in set(lengths) - self._plans.keys():
            self._plans[length] = np.array(
                self._limit.substrings(length), np.int64
            ).reshape(-1, 4)
        plans = [self._plans[length] for length in lengths]
        substrings = RaggedArray(
            np.concatenate([np.empty((0, 4), np.int64), *plans]),
            lengths_to_offsets(list(map(len, plans))),
        )
        line_indices, (starts, sizes, index_ids, is_segment) = (
            substrings.rows,
            substrings.values.T,
        )
        starts = starts + lengths_to_offsets(lengths)[line_indices]

        code_points = to_code_points("".join(lines))
        if len(code_points) > len(self._powers):
            bases = (HASH_BASE, np.uint64(pow(int(HASH_BASE), -1, 2**64)))
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(code_points), base)) for base in bases
            )
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[starts + sizes] - prefix_sums[starts]
        ) * self._inverse_powers[starts]
        return (
            line_indices,
            splitmix64(hashes + splitmix64(index_ids.astype(np.uint64))),
            is_segment == 1,
        )


def choose_selective_cuts(sample: Sequence[str], limit: EditLimit) -> list[int]:
    """Choose cut points for equal-length lines, from 0 to that length, so that all segments are equally selective.

    Returns an empty list if the sample shows that too many lines would still share a segment.
    """
    length = len(sample[0])
    code_points = np.array([to_code_points(line) for line in sample])
    collision_prob = (
        sum((code_points == line).sum(axis=0) for line in code_points)
        / len(sample) ** 2
    )
    entropy = -np.log(collision_prob)
    quantiles = np.linspace(0, entropy.sum(), limit.edits(length) + 2)[1:-1]
    cuts = [
        0,
        *np.searchsorted(np.cumsum(entropy) - entropy / 2, quantiles).tolist(),
        length,
    ]
    segment_counts = Counter(
        (start, line[start:stop]) for line in sample for start, stop in pairwise(cuts)
    )
    surviving_pairs = sum(count * (count - 1) for count in segment_counts.values())
    return (
        cuts
        if surviving_pairs
        < _MAX_SURVIVING_PAIR_FRACTION * len(sample) * (len(sample) - 1)
        else []
    )


def generate_probes(line: str, cuts: Sequence[int]) -> Iterator[tuple[int, int, str]]:
    """Yield (segment, shift, substring) wherever `line` could contain an unchanged segment of a line split at `cuts`."""
    for segment, (start, stop) in enumerate(pairwise(cuts)):
        for shift in _shift_range(segment, len(cuts) - 2, len(line) - cuts[-1]):
            if -start <= shift <= len(line) - stop:
                yield segment, shift, line[start + shift : stop + shift]


def _shift_range(segment: int, edits: int, length_diff: int) -> range:
    """Return the possible shifts of a segment in a line that is `length_diff` characters longer.

    Segment i only needs to be probed with at most i preceding edits; otherwise another segment is also unchanged.
    """
    edits_after = edits - segment
    return range(
        max(-segment, length_diff - edits_after),
        min(segment, length_diff + edits_after) + 1,
    )


def _round_down_length(length: int) -> int:
    """Round the length down to its three most significant bits, which retains more than 80% of its value."""
    dropped_bits = max(length.bit_length() - 3, 0)
    return length >> dropped_bits << dropped_bits
