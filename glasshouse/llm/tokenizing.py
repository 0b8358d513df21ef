"""Encode text with a `tokenizers` file, caching token IDs to avoid re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from glasshouse.llm.arrays import RaggedArray, lengths_to_offsets, chunk_by_size
from glasshouse.llm.tasks import CHUNK_BYTES

# Size limit for the word cache. Common words appear early, so a full cache just stops accepting new entries.
MAX_KNOWN_BYTES = 32 * 2**20

# The `tokenizers` library is fastest on inputs of about this size.
_BYTES_PER_CALL = 2048
_WORD_BATCH_SIZE = 2**15

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Encoder:
    """Produce the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Byte-level BPE never merges across word boundaries, so each word (with its leading whitespace) can
    be encoded independently and cached. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer)
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known_words = pa.array([], pa.binary())
        self._known_ids = RaggedArray(
            np.empty(0, np.min_scalar_type(self.highest_id)), lengths_to_offsets([])
        )

    def encode(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text. Texts must be valid UTF-8."""
        if not self._by_word:
            yield from (self._ids_of([text.decode()]) for text in texts)
            return
        splits = [
            _split_words(texts[chunk])
            for chunk in chunk_by_size([len(text) for text in texts], CHUNK_BYTES)
        ]
        words = (
            pa.chunked_array([words for words, _ in splits], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        unique_words = words.dictionary
        word_offsets = lengths_to_offsets(
            [count for _, counts in splits for count in counts]
        )

        # Build the hash table from this batch's words and probe it with the larger cache to keep the table small.
        batch_indices = (
            pc.index_in(self._known_words, unique_words).fill_null(-1).to_numpy()
        )
        lookup_rows = np.full(len(unique_words), -1)
        lookup_rows[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = unique_words.filter(lookup_rows < 0)
        lookup_rows[lookup_rows < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )

        cached_ids = self._known_ids
        new_ids = self._encoded(new_words)
        offsets = np.append(
            cached_ids.offsets, len(cached_ids.values) + new_ids.offsets[1:]
        )
        lookup_table = RaggedArray(
            np.append(cached_ids.values, new_ids.values), offsets
        )
        if self._known_words.nbytes < MAX_KNOWN_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                lookup_table,
            )
        ids_by_word = lookup_table.take(lookup_rows)
        word_indices = words.indices.to_numpy()
        for chunk in chunk_by_size(np.diff(word_offsets), _WORD_BATCH_SIZE):
            bounds = word_offsets[chunk.start : chunk.stop + 1]
            ids = ids_by_word.take(word_indices[bounds[0] : bounds[-1]])
            yield from np.split(ids.values, ids.offsets[bounds[1:-1] - bounds[0]])

    def _encoded(self, words: pa.Array) -> RaggedArray:
        sizes = pc.binary_length(words).to_numpy()
        id_chunks = [
            self._ids_of(_rejoin_words(words[chunk].to_pylist()))
            for chunk in chunk_by_size(sizes, _BYTES_PER_CALL)
        ]
        ids = np.concatenate([self._known_ids.values[:0], *id_chunks])
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(sizes)
            ),
        )

    def _ids_of(self, segments: list[str]) -> np.ndarray:
        """Encode each segment independently and return the concatenated token IDs."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self._known_ids.values.dtype)


def _split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a character known not to be whitespace.

    Returns the words and the word count of each text.
    """
    data = b"".join(texts)
    byte_values = np.frombuffer(data, np.uint8)
    candidates = 1 + np.flatnonzero(
        ((byte_values[1:] == ord(" ")) | (byte_values[1:] == ord("\n")))
        & (byte_values[:-1] > ord(" "))
    )
    after_multibyte = candidates[byte_values[candidates - 1] > 127]
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = True
    is_boundary[
        after_multibyte[
            np.isin(byte_values[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)
        ]
    ] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.diff(np.searchsorted(boundaries, text_offsets))


def _rejoin_words(words: Sequence[bytes]) -> list[str]:
    """Concatenate words into fewer strings, joining only where the tokenizer will split them again."""
    texts: list[str] = []
    for word in map(bytes.decode, words):
        if texts and word[0] in " \n" and not texts[-1][-1].isspace():
            texts[-1] += word
        else:
            texts.append(word)
    return texts


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, where each token character represents one byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            all("!" <= character <= "~" for character in token.content)
            and not (token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
