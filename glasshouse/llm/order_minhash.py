"""Order MinHash (Marçais et al. 2019): sketches that collide when texts share shingles in the same order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from glasshouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
)
from glasshouse.llm.words import HASH_BASE, lowercase_utf8, hash_ngrams, hash_words

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Each sketch selects the `picks` lowest-ranked shingles under its own permutation and hashes them in text order.

    Texts with an edit similarity of 0.8 have a Jaccard similarity of at least 2/3. With the defaults,
    a fifth of their sketches collide, and the probability of no collision is about 1 in 40,000.
    """

    shingle_words: int = 5
    picks: int = 4
    sketches: int = 48
    seed: int = 0

    def shingles(self, texts: Sequence[bytes]) -> RaggedArray:
        """Return each text's shingle hashes in order. A text shorter than `shingle_words` forms a single shingle."""
        return hash_ngrams(
            hash_words([lowercase_utf8(text) for text in texts]),
            self.shingle_words,
            keep_short=True,
        )

    def keys(self, shingles: RaggedArray) -> RaggedArray:
        """Return one bucket key per sketch for every non-empty row."""
        hashes = hash_with_occurrence_index(shingles).values
        is_nonempty = shingles.lengths > 0
        starts = shingles.offsets[:-1][is_nonempty]
        multipliers = (
            splitmix64(
                np.arange(1, self.sketches + 1, dtype=np.uint64) * HASH_BASE
                + np.uint64(self.seed)
            )
            | 1
        )

        # Pack each shingle's rank and position into one integer, so a row's minimum also gives its argmin.
        high_bits = hashes & ~_LOW_32_BITS_MASK
        positions = np.arange(len(hashes), dtype=np.uint64)
        selected_positions = np.empty(
            (len(starts), self.sketches, self.picks), np.int64
        )
        for sketch_idx, multiplier in enumerate(multipliers):
            packed_ranks = high_bits * multiplier + positions
            for pick_idx in range(self.picks):
                min_positions = (
                    np.minimum.reduceat(packed_ranks, starts) & _LOW_32_BITS_MASK
                ).view(np.int64)
                selected_positions[:, sketch_idx, pick_idx] = min_positions
                packed_ranks[min_positions] |= ~_LOW_32_BITS_MASK

        ordered_hashes = hashes[np.sort(selected_positions)]
        keys = multipliers
        for pick_idx in range(self.picks):
            keys = splitmix64(keys + ordered_hashes[:, :, pick_idx])
        return RaggedArray(
            keys.ravel(), lengths_to_offsets(is_nonempty * self.sketches)
        )


def hash_with_occurrence_index(shingles: RaggedArray) -> RaggedArray:
    """Rehash each shingle with its occurrence index in the row, so repeated shingles get distinct hashes."""
    row_salted = shingles.values + splitmix64(shingles.rows.view(np.uint64))
    order = np.argsort(row_salted, kind="stable")
    run_starts = find_run_starts(row_salted[order])
    occurrence_index = np.empty(len(order), np.uint64)
    occurrence_index[order] = np.arange(len(order)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(order))
    )
    return RaggedArray(
        splitmix64(shingles.values + occurrence_index * HASH_BASE), shingles.offsets
    )
