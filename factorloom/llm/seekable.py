"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is a skippable frame, so any Zstandard tool can still decompress the whole file. Each entry
stores a frame's compressed size, decompressed size and the low 32 bits of its content's XXH64.
"""

import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from factorloom.llm.blocks import lengths_to_offsets

# The format's magic numbers, and the descriptor flag indicating that entries have checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class SeekableWriter:
    """Writes frames to a stream. The stream is complete only after ``finish`` is called."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Append a frame that can be decompressed independently, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        footer = struct.pack(
            _FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads individual frames from a stream. Raises ``ValueError`` on corrupt data."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER)
        table_end = stream.seek(0, os.SEEK_END) - footer_size
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._bytes(table_end, footer_size)
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_size = n_frames * struct.calcsize(_ENTRY)
        table = self._bytes(table_end - table_size, table_size)
        self._entries = np.frombuffer(table, "<u4").reshape(n_frames, 3)
        self._starts = lengths_to_offsets(self._entries[:, 0])[:-1]
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Decompress a frame and verify its checksum. Negative indices count from the end."""
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        compressed = self._bytes(int(self._starts[index]), compressed_size)
        try:
            content = self._decompressor.decompress(
                compressed, max_output_size=decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(f"frame {index} does not match its checksum")
        return content

    def _bytes(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise ValueError("the file is shorter than its seek table")
        self._stream.seek(offset)
        return self._stream.read(length)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
