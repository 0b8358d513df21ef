"""Store a tokenized corpus as compressed shards with random access to individual documents.

A shard is a seekable Zstandard file with one frame per document. Each frame holds token IDs as
little-endian uint16, or uint32 if the vocabulary requires it. The file's JSON metadata records this
width as `id_bytes`, along with the `doc_ids` of the frames. The Parquet table `manifest` lists the
shards in order. It is written last, so a directory without a manifest is incomplete.

Executors open the files through PyArrow, so the directory must be on a file system PyArrow supports.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.filesystem import Location
from glasshouse.llm.arrays import lengths_to_offsets, chunk_by_size
from glasshouse.llm.seekable import SeekableReader, SeekableWriter
from glasshouse.llm.tasks import Columns, as_rows, select_id_and_text, map_partitions
from glasshouse.llm.tokenizing import Encoder
from glasshouse.operators.ordered import with_window_columns, running_sum
from glasshouse.scratch import materialize

_CHUNK_BYTES = 4 * 2**20
_MIN_SHARD_BYTES = 2**20


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    shard_bytes: int = 512 * 2**20,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and write shards sorted by doc_id to a new directory.

    Each shard covers about `shard_bytes` of text, or less if needed to use all cores. Returns the
    manifest: file, first_doc_id, last_doc_id, n_documents, n_tokens and `start` (the total token
    count of all preceding shards).

    Rows are not deduplicated. Null or empty text produces only `end_id`, and invalid UTF-8 is replaced
    with U+FFFD. Null IDs sort first, and ties are broken by a hash of the text. Each document is one
    frame regardless of length. Other columns are ignored, and an empty corpus produces an empty manifest.
    """
    spark = documents.sparkSession
    location = Location(spark, output_dir)
    if location.child_names():
        raise FileExistsError(f"{output_dir} is not empty")
    uri = location.uri
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            file_name = f"shard-{TaskContext.get().partitionId():07}.zst"
            summary = _write_shard(
                f"{uri}/{file_name}",
                chain([first_batch], batches),
                Encoder(tokenizer_json),
                end_id,
            )
            yield [[value] for value in (file_name, *summary)]

    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_shards = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_SHARD_BYTES
    )
    num_shards = max(math.ceil(total_bytes / shard_bytes), min_shards, 1)
    texts = select_id_and_text(
        documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    shards = map_partitions(
        texts.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        write_partition,
        "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long",
    )
    manifest = with_window_columns(
        materialize(shards), [], ["file"], end=running_sum("n_tokens")
    )
    manifest.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "end"
    ).write.parquet(f"{location.path}/manifest")
    return spark.read.parquet(f"{location.path}/manifest")


def read_token_shards(
    spark: SparkSession, input_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in `doc_ids`, without reading or decompressing other frames.

    Returns doc_id, start (the document's token offset in the corpus), n_tokens, and `token_ids` as
    little-endian uint32. A frame checksum mismatch fails the job.
    """
    location = Location(spark, input_dir)
    uri = location.uri
    shards = spark.read.parquet(f"{location.path}/manifest")
    requested_ids = None if doc_ids is None else frozenset(doc_ids)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_name, start, first_id, last_id in chain.from_iterable(
            map(as_rows, batches)
        ):
            if requested_ids is None or (
                first_id is not None
                and any(first_id <= doc_id <= last_id for doc_id in requested_ids)
            ):
                yield from _read_shard(f"{uri}/{file_name}", start, requested_ids)

    shards = shards.select("file", "start", "first_doc_id", "last_doc_id")
    partitioned_shards = shards.repartitionByRange(max(shards.count(), 1), "file")
    return map_partitions(
        partitioned_shards,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _write_shard(
    uri: str, batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> tuple:
    """Write to a per-attempt temporary file and rename it, so a lost executor leaves no partial shard."""
    fs, path = FileSystem.from_uri(uri)
    parent_dir, _, file_name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    token_dtype = np.dtype("<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4")
    end_token_bytes = np.array([end_id], token_dtype).tobytes()
    doc_ids, n_tokens = [], 0
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        writer = SeekableWriter(stream)
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            for token_ids in encoder.encode(batch["text"].to_pylist()):
                writer.add_frame(
                    token_ids.astype(token_dtype).tobytes() + end_token_bytes
                )
                n_tokens += len(token_ids) + 1
        writer.finish(
            json.dumps({"id_bytes": token_dtype.itemsize, "doc_ids": doc_ids}).encode()
        )
    fs.move(temp_path, path)
    return (
        next((doc_id for doc_id in doc_ids if doc_id is not None), None),
        doc_ids[-1],
        len(doc_ids),
        n_tokens,
    )


def _read_shard(
    uri: str, shard_offset: int, requested_ids: Collection[int] | None
) -> Iterator[Columns]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        reader = SeekableReader(file)
        metadata = json.loads(reader.metadata())
        doc_ids = metadata["doc_ids"]
        token_dtype = np.dtype(f"<u{metadata['id_bytes']}")
        token_counts = reader.content_sizes.astype(np.int64) // token_dtype.itemsize
        doc_offsets = shard_offset + lengths_to_offsets(token_counts)
        selected_frames = np.flatnonzero(
            [requested_ids is None or doc_id in requested_ids for doc_id in doc_ids]
        )
        for chunk in chunk_by_size(reader.content_sizes[selected_frames], _CHUNK_BYTES):
            frames = selected_frames[chunk]
            token_ids = [
                np.frombuffer(reader.frame(frame), token_dtype).astype("<u4").tobytes()
                for frame in frames
            ]
            yield [doc_ids[frame] for frame in frames], doc_offsets[
                frames
            ], token_counts[frames], token_ids
