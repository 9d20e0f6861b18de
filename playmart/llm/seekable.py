"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to a
single frame without reading the others.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, checksum flag and little-endian layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
TABLE_HEADER = struct.Struct("<II")
TABLE_ENTRY = struct.Struct("<III")
TABLE_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        position = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._open_frame:
            self._close_frame()
        footer = TABLE_FOOTER.pack(len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._file.write(TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)

    def _close_frame(self) -> None:
        content, self._open_frame = self._open_frame, bytearray()
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(
            TABLE_ENTRY.pack(len(frame), len(content), _checksum(content))
        )


class FrameReader:
    """Provides random access to a file's frames. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.seek(0, 2) - TABLE_FOOTER.size
        num_frames, flags, magic = TABLE_FOOTER.unpack(
            self._read(footer_start, TABLE_FOOTER.size)
        )
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_bytes = num_frames * TABLE_ENTRY.size
        table = self._read(footer_start - table_bytes, table_bytes)
        self._entries = list(TABLE_ENTRY.iter_unpack(table))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, size, checksum = self._entries[index]
        try:
            content = self._decompressor.decompress(
                self._read(self._starts[index], compressed_size), size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise ValueError(f"frame {index} is damaged")
        return content

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise ValueError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(size)


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
