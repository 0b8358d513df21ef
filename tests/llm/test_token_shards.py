import io
import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from glasshouse.llm.jobs import tokenized_corpus
from glasshouse.llm.seekable import DamagedFileError, SeekableReader, SeekableWriter
from glasshouse.llm.token_shards import (
    _write_shard,
    read_token_shards,
    write_token_shards,
)
from glasshouse.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    random_text,
)
from tests.support import read_table_rows, values

TEXT_FRAGMENTS = [
    *"a1'.é漢🙂 \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000’",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_file()).read_text())


def token_ids_by_start(df):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in values(df, "start", "token_ids")
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == list(map(encode, texts))


def test_full_word_cache_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr("glasshouse.llm.tokenizing.MAX_KNOWN_BYTES", 100)
    encoder = Encoder(Path(tokenizer_file()).read_text())
    for text in (random_text(1, 40), random_text(1, 80), random_text(1, 80)):
        assert next(encoder.encode([text.encode()])).tolist() == encode(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    text = "Some  Words,\nand é"
    [ids] = Encoder(Path(tokenizer_path).read_text()).encode([text.encode()])
    assert (
        ids.tolist()
        == Tokenizer.from_file(tokenizer_path)
        .encode(text, add_special_tokens=False)
        .ids
    )


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir, encode):
    documents = sorted(
        (row["doc_id"], [*encode(row["text"]), 0])
        for row in read_table_rows(data_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in documents), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(documents, offsets)
    ]
    assert values(tokenized_corpus(spark, data_dir)) == expected


def test_edge_case_rows_round_trip(spark, tmp_path, encode):
    shard_dir = str(tmp_path / "odd shards")
    write_token_shards(
        make_edge_case_corpus(spark),
        shard_dir,
        tokenizer_file(),
        end_id=70_000,
        shard_bytes=200_000,
    )
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: row[0] or 0)
    assert token_ids_by_start(read_token_shards(spark, shard_dir)) == [
        [*encode(text), 70_000] for _, text in sorted_rows
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(make_edge_case_corpus(spark), shard_dir, tokenizer_file())


def test_empty_corpus_writes_no_shards(spark, tmp_path):
    assert (
        write_token_shards(
            make_corpus(spark, []), str(tmp_path), tokenizer_file()
        ).count()
        == 0
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0


def test_reads_only_requested_frames(spark, tmp_path, encode):
    texts = [random_text(seed, 50) for seed in range(30)]
    manifest_df = write_token_shards(
        make_corpus(spark, texts), str(tmp_path), tokenizer_file(), shard_bytes=4000
    )
    first_shard, *_, last_shard = (
        tmp_path / name for name in values(manifest_df, "file")
    )
    # Simulate corruption: flip one bit in the frame of document 0 and truncate the last shard to zero bytes.
    content = bytearray(first_shard.read_bytes())
    content[40] ^= 1
    first_shard.write_bytes(content)
    last_shard.write_bytes(b"")
    result_df = read_token_shards(spark, str(tmp_path), [1, 12, 99])
    assert token_ids_by_start(result_df) == [
        [*encode(texts[1]), 0],
        [*encode(texts[12]), 0],
    ]
    with pytest.raises(PythonException, match="DamagedFileError"):
        read_token_shards(spark, str(tmp_path), [0]).collect()


def test_shard_write_is_atomic_and_idempotent(tmp_path, encoder):
    batch = pa.record_batch({"doc_id": [1], "text": [b"some words"]})
    shard_path = tmp_path / "shard.zst"

    def failing_batches():
        yield batch
        raise ConnectionError("the executor is lost")

    with pytest.raises(ConnectionError):
        _write_shard(shard_path.as_uri(), failing_batches(), encoder, 0)
    assert not shard_path.exists()
    assert (
        len(
            {
                (
                    _write_shard(shard_path.as_uri(), [batch], encoder, 0),
                    shard_path.read_bytes(),
                )
                for _ in range(2)
            }
        )
        == 1
    )


def test_output_conforms_to_zstd_seekable_format():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in (b"first", b"second" * 100):
        writer.add_frame(content)
    writer.finish(b"about")
    file_bytes = stream.getvalue()
    assert struct.unpack("<IBI", file_bytes[-9:]) == (3, 0x80, 0x8F92EAB1)
    sequential_reader = zstandard.ZstdDecompressor().stream_reader(
        file_bytes, read_across_frames=True
    )
    assert sequential_reader.read() == b"first" + b"second" * 100
    reader = SeekableReader(pa.BufferReader(file_bytes))
    assert (reader.frame(1), reader.frame(0), reader.metadata()) == (
        b"second" * 100,
        b"first",
        b"about",
    )
    with pytest.raises(DamagedFileError, match="checksum"):
        SeekableReader(pa.BufferReader(file_bytes.replace(b"first", b"frost"))).frame(0)
    with pytest.raises(DamagedFileError, match="seek table"):
        SeekableReader(pa.BufferReader(file_bytes[:-1]))
