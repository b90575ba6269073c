"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file; the seek table adds random access to frames.
"""

import struct
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts of the seek table.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


def compress_frame(content: bytes) -> bytes:
    """Compress `content` into an independent frame that includes its size and checksum."""
    return zstandard.ZstdCompressor(write_checksum=True).compress(content)


def build_seek_table(frames: Sequence[bytes]) -> bytes:
    """Build the seek table to append after `frames` at the end of the file."""
    entries = (
        struct.pack(_ENTRY_FORMAT, len(f), zstandard.frame_content_size(f))
        for f in frames
    )
    table = b"".join(entries) + struct.pack(
        _FOOTER_FORMAT, len(frames), 0, SEEKABLE_MAGIC
    )
    return struct.pack(_HEADER_FORMAT, SKIPPABLE_MAGIC, len(table)) + table


class FrameReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = file.size() - footer_size
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_size, footer_offset)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain Zstandard seek table")
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, file.read_at(table_size, footer_offset - table_size)
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]
        self._file = file

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int) -> bytes:
        """Decompress a frame, verify its checksum and return its content."""
        start, end = self._starts[frame_index : frame_index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
