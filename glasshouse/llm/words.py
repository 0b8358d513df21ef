"""Compute 64-bit hashes of words and word n-grams.

A word is a sequence of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from glasshouse.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64

# Table for bytes.translate that lowercases A-Z and maps word separators to zero.
NORMALIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)

# Odd multiplier for the rolling hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 32


def concat_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Join texts with a space before each and eight after the last. Return the buffer and start offsets."""
    return b" ".join([b"", *texts, b" " * 7]), 1 + lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans of `data`, which must extend at least eight bytes past the last span."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    long_spans = zip(starts[pending].tolist(), lengths[pending].tolist())
    hashes[pending] = np.fromiter(
        (
            xxhash.xxh3_64_intdigest(data[start : start + size])
            for start, size in long_spans
        ),
        np.uint64,
    )
    return hashes


def hash_words(texts: Sequence[bytes]) -> RaggedArray:
    """Return the word hashes of each UTF-8 text."""
    data, text_starts = concat_texts(texts)
    data = data.translate(NORMALIZE_TABLE)
    is_word_byte = np.frombuffer(data, np.uint8) != 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return RaggedArray(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def hash_ngrams(
    tokens: RaggedArray, size: int, keep_short: bool = False
) -> RaggedArray:
    """Hash each row's n-grams of `size` tokens. With `keep_short`, a shorter non-empty row counts as one n-gram."""
    lengths = tokens.lengths
    remaining = np.repeat(tokens.offsets[1:], lengths) - np.arange(len(tokens.values))
    hashes = tokens.values.copy()
    for step in range(1, size):
        hashes *= HASH_BASE
        hashes[:-step] += tokens.values[step:] * (remaining[:-step] > step)
    is_ngram_start = remaining >= size
    if keep_short:
        is_ngram_start[tokens.offsets[:-1][lengths > 0]] = True
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, int(keep_short)))
    return RaggedArray(splitmix64(hashes[is_ngram_start]), lengths_to_offsets(counts))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def decoded(text: bytes) -> str:
    """Decode UTF-8, preserving invalid bytes as distinct surrogate escapes."""
    return text.decode("utf-8", "surrogateescape")


def lowercase_utf8(text: bytes) -> bytes:
    """Lowercase UTF-8 text, including non-ASCII letters."""
    return decoded(text).lower().encode("utf-8", "surrogateescape")
