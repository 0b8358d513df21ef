"""Banded, bit-parallel edit distance (Myers 1999, with the diagonal band of Hyyrö 2003)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

_INITIAL_BAND_MARGIN = 12


def is_within_edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_distance`.

    Most alignments stay near the main diagonal, so a narrow band is tried first. A narrow band can only
    confirm a match; ruling one out requires a band that covers every alignment of `max_distance` edits.
    """
    longer, shorter = sorted(
        _strip_common_affixes(first, second), key=len, reverse=True
    )
    max_margin = (max_distance - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    if len(longer) <= max_distance:
        return True
    margin = _INITIAL_BAND_MARGIN
    while margin < max_margin:
        if banded_edit_distance(longer, shorter, margin, max_distance) <= max_distance:
            return True
        margin *= 16
    return (
        banded_edit_distance(longer, shorter, max_margin, max_distance) <= max_distance
    )


def banded_edit_distance(
    longer: Sequence[Hashable],
    shorter: Sequence[Hashable],
    margin: int,
    max_distance: int,
) -> int:
    """Compute the edit distance within a diagonal band, exiting early once it exceeds `max_distance`.

    The band extends `margin` diagonals beyond those through the DP matrix's start and end corners.
    Each band column is encoded as bit vectors with one bit per diagonal. Following Hyyrö's notation,
    `vp` and `vn` mark vertical deltas of +1 and -1, `hp` marks horizontal deltas of +1, and `d0` marks
    diagonal deltas of 0.
    """
    distance = len(longer) - len(shorter)
    lookahead = distance + margin
    band_mask = (2 << (margin + lookahead)) - 1
    end_diagonal_mask = 1 << lookahead
    vn = (1 << margin) - 1
    vp = band_mask ^ vn

    # Maps each symbol to an offset in `longer` and a bitmask of its occurrences seen so far, relative to that offset.
    match_masks: dict[Hashable, tuple[int, int]] = {}
    for column in range(-lookahead, len(shorter)):
        top, bottom = column - margin, column + lookahead
        if bottom < len(longer):
            offset, mask = match_masks.get(longer[bottom], (bottom, 0))
            if offset < top:
                offset, mask = top, mask >> (top - offset)
            match_masks[longer[bottom]] = (
                (offset, mask | 1 << (bottom - offset)) if mask else (bottom, 1)
            )
        if column < 0:
            continue
        offset, mask = match_masks.get(shorter[column], (top, 0))
        eq = mask << (offset - top) if offset >= top else mask >> (top - offset)
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
        hp = vn | (band_mask ^ (d0 | vp))
        d0_shifted = d0 >> 1
        vp = (d0 & vp) | (band_mask ^ (d0_shifted | hp))
        vn = d0_shifted & hp
        if not d0 & end_diagonal_mask:
            distance += 1
            if distance > max_distance:
                break
    return distance


def _strip_common_affixes(
    first: Sequence, second: Sequence
) -> tuple[Sequence, Sequence]:
    for _ in range(2):
        prefix_length = _common_prefix_length(first, second)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        if first[low:mid] == second[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low
