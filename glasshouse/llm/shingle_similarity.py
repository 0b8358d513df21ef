"""Edit similarity of shingle sequences, and a cheap prefilter with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np

from glasshouse.llm.alignment import is_within_edit_distance

Lengths = TypeVar("Lengths")


def max_allowed_edits(longer_length: Lengths, threshold: float) -> Lengths:
    """Return the maximum edit distance that still meets the similarity `threshold`, before rounding down."""
    return longer_length * (1 - threshold) + 1e-9


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    max_edits = int(max_allowed_edits(max(len(left), len(right)), threshold))
    left_list = left.tolist()
    right_list = right.tolist()
    left_set = set(left_list)
    right_set = set(right_list)
    # Each shingle missing from the other text costs an edit. This lower bound rejects most pairs without alignment.
    num_unmatched = max(len(left_set), len(right_set)) - len(left_set & right_set)
    return num_unmatched <= max_edits and is_within_edit_distance(
        left_list, right_list, max_edits
    )


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitset in which each shingle toggles one bit. Its size is a power of two, at least 8 bits per shingle."""
    bits = np.zeros(max(64, 8 << len(shingles).bit_length()), np.uint8)
    np.bitwise_xor.at(bits, (shingles % len(bits)).astype(np.intp), 1)
    return np.packbits(bits).tobytes()


def plausible_pairs(
    ids: Sequence[int],
    classes: Sequence[int],
    lengths: Sequence[int],
    bits: Sequence[bytes],
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield cross-cluster id pairs that may be similar given their lengths and `parity_sketch`, larger cluster first.

    A substitution flips at most two bits, and an insertion or deletion flips one. This bound still holds
    when a longer bitset is XOR-folded to the width of a shorter one.
    """
    _, cluster_indices, cluster_sizes = np.unique(
        classes, return_inverse=True, return_counts=True
    )
    ranks = cluster_sizes[cluster_indices] * len(cluster_sizes) + cluster_indices
    lengths = np.array(lengths)
    widths = np.array([len(sketch) // 8 for sketch in bits])
    for width in np.unique(widths):
        rows = np.flatnonzero(widths >= width)
        sketch_blocks = (
            np.frombuffer(bits[row], np.uint64).reshape(-1, width) for row in rows
        )
        folded = np.array([np.bitwise_xor.reduce(blocks) for blocks in sketch_blocks])
        is_wider = widths[rows] > width
        row_ranks = ranks[rows]
        for rank in np.unique(row_ranks[~is_wider]):
            other_indices = np.flatnonzero(
                (row_ranks < rank) | is_wider & (row_ranks > rank)
            )
            other_rows = rows[other_indices]
            other_bits = folded[other_indices]
            for idx in (
                np.flatnonzero((row_ranks == rank) & ~is_wider)
                if len(other_indices)
                else ()
            ):
                row = rows[idx]
                max_edits = max_allowed_edits(
                    np.maximum(lengths[other_rows], lengths[row]), threshold
                )
                hamming_distances = np.bitwise_count(other_bits ^ folded[idx]).sum(
                    axis=1, dtype=np.int32
                )
                min_edits = (
                    hamming_distances + np.abs(lengths[other_rows] - lengths[row])
                ) / 2
                for other_row in other_rows[min_edits <= max_edits]:
                    yield (
                        (ids[row], ids[other_row])
                        if rank > ranks[other_row]
                        else (ids[other_row], ids[row])
                    )
