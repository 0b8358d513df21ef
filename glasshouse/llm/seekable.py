"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

Any zstd tool can decompress the whole file, since the seek table and metadata are stored in skippable frames.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from glasshouse.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and struct layouts from the format specification.
_METADATA_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class DamagedFileError(OSError):
    """Raised when a file is truncated, or a frame is corrupt or does not match its seek table entry."""


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._table = bytearray()

    def add_frame(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finalize the file by writing the metadata frame, which has its own checksum, and the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._append(_skippable_frame(_METADATA_MAGIC, compressed), b"")
        footer = struct.pack(
            _FOOTER,
            len(self._table) // struct.calcsize(_ENTRY),
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        )
        self._stream.write(_skippable_frame(_TABLE_MAGIC, self._table + footer))

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class SeekableReader:
    """Random-access reader that loads the seek table once and reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.size() - struct.calcsize(_FOOTER)
        if footer_start < 0:
            raise DamagedFileError("the file is too short for a seek table")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_start)
        )
        table_size = num_frames * struct.calcsize(_ENTRY)
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or not 0 < table_size <= footer_start:
            raise DamagedFileError("the file does not end with a seek table")
        table = np.frombuffer(
            file.read_at(table_size, footer_start - table_size), "<u4"
        ).reshape(num_frames, 3)
        self._offsets = lengths_to_offsets(table[:, 0])
        self._checksums = table[:, 2]
        self.content_sizes = table[:-1, 1]

    def metadata(self) -> bytes:
        return self._unpacked(
            self._stored(len(self.content_sizes))[struct.calcsize(_HEADER) :]
        )

    def frame(self, index: int) -> bytes:
        content = self._unpacked(self._stored(index))
        if (
            len(content) != self.content_sizes[index]
            or _checksum(content) != self._checksums[index]
        ):
            raise DamagedFileError(f"frame {index} does not match its checksum")
        return content

    def _stored(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2].tolist()
        return self._file.read_at(end - start, start)

    def _unpacked(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedFileError(str(error)) from error


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
