"""Extract the body and text boxes from binary Word files (Word 97 and later).

A ``.doc`` file is a compound file whose streams are stored as sector chains. One stream holds the text in
non-contiguous pieces, and the piece table in another gives their reading order. Formatting is ignored.
"""

import codecs
import struct
from itertools import pairwise

from docketry.functions.text import SIGNATURES
from docketry.sources.decoders import CorruptDocument, UnsupportedDocument

# Sizes and markers of the compound file format.
_END_OF_CHAIN = 0xFFFFFFFE
_HEADER_DIFAT_ENTRIES = 109
_DIRECTORY_ENTRY_BYTES = 128
_MINI_SECTOR_BYTES = 64
_MINI_STREAM_LIMIT = 4096

# Offsets and flags in the WordDocument stream header (FIB) and the tables it points to.
_VERSION_AT = 0x02
_FLAGS_AT = 0x0A
_STORY_LENGTHS_AT = 0x4C
_PIECE_LIST_AT = 0x1A2
_BOX_LIST_AT = 0x25A
_VERSIONS_BEFORE_97 = range(101, 106)
_ENCRYPTED, _SECOND_TABLE = 0x100, 0x200
_PIECE_ENTRY_BYTES, _BOX_ENTRY_BYTES = 8, 22
_COMPRESSED_PIECE_FLAG = 1 << 30

# Windows-1252, with the five unassigned bytes mapped to the code points of the same value.
_CP1252_DECODING_TABLE = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in range(256)
)


def decode_binary_word(content: bytes) -> tuple[str, list[str]]:
    """Decode a binary ``.doc`` file. Table cells end in CR and U+0007; headers and notes are omitted.

    Raises:
        CorruptDocument: If the file is encrypted or incomplete.
        UnsupportedDocument: If the file has a different format or predates Word 97.
    """
    if not content.startswith(SIGNATURES["legacy"]):
        raise UnsupportedDocument("not a binary Word file")
    container = _CompoundFile(content)
    main_stream = container.stream("WordDocument")
    [version], [flags] = _unpack(main_stream, _VERSION_AT, "H"), _unpack(
        main_stream, _FLAGS_AT, "H"
    )
    if version in _VERSIONS_BEFORE_97:
        raise UnsupportedDocument("a file from before Word 97")
    if flags & _ENCRYPTED:
        raise CorruptDocument("the file is encrypted")
    table_stream = container.stream("1Table" if flags & _SECOND_TABLE else "0Table")
    stories = _read_piece_text(
        main_stream,
        _slice_bytes(table_stream, *_unpack(main_stream, _PIECE_LIST_AT, "2I")),
    )

    def decode_range(start: int, end: int) -> str:
        return (
            _slice_bytes(stories, 2 * start, 2 * (end - start))
            .decode("utf-16-le", "replace")
            .replace("\a", "\r\a")
        )

    # The body is the first story and text boxes are the seventh, whose last range is not a text box.
    story_lengths = _unpack(main_stream, _STORY_LENGTHS_AT, "6I")
    box_positions = _read_character_positions(
        _slice_bytes(table_stream, *_unpack(main_stream, _BOX_LIST_AT, "2I")),
        _BOX_ENTRY_BYTES,
    )[:-1]
    return decode_range(0, story_lengths[0]), [
        decode_range(*box)
        for box in pairwise(pos + sum(story_lengths) for pos in box_positions)
    ]


def _read_piece_text(main_stream: bytes, piece_table: bytes) -> bytes:
    """Concatenate the text of all pieces in reading order, encoded as UTF-16."""
    cursor = 0
    while _slice_bytes(piece_table, cursor, 1) == b"\x01":
        cursor += 3 + _unpack(piece_table, cursor + 1, "H")[0]
    marker, length = _unpack(piece_table, cursor, "BI")
    if marker != 2:
        raise CorruptDocument("the list of pieces is missing")
    pieces = _slice_bytes(piece_table, cursor + 5, length)
    chunks = []
    positions = _read_character_positions(pieces, _PIECE_ENTRY_BYTES)
    for index, (start, end) in enumerate(pairwise(positions)):
        [offset] = _unpack(
            pieces, 4 * len(positions) + index * _PIECE_ENTRY_BYTES + 2, "I"
        )
        if offset & _COMPRESSED_PIECE_FLAG:
            cp1252_bytes = _slice_bytes(
                main_stream, (offset - _COMPRESSED_PIECE_FLAG) // 2, end - start
            )
            chunks.append(
                codecs.charmap_decode(cp1252_bytes, "strict", _CP1252_DECODING_TABLE)[
                    0
                ].encode("utf-16-le")
            )
        else:
            chunks.append(_slice_bytes(main_stream, offset, 2 * (end - start)))
    return b"".join(chunks)


def _read_character_positions(table: bytes, entry_bytes: int) -> tuple[int, ...]:
    """Read the n + 1 character positions at the start of a table with n entries."""
    return _unpack(table, 0, f"{(len(table) + entry_bytes) // (4 + entry_bytes)}I")


def _slice_bytes(data: bytes, start: int, length: int) -> bytes:
    if len(chunk := data[start : start + length]) != length:
        raise CorruptDocument("a part of the file is missing or cut off")
    return chunk


def _unpack(data: bytes, start: int, fmt: str) -> tuple[int, ...]:
    return struct.unpack(
        f"<{fmt}", _slice_bytes(data, start, struct.calcsize(f"<{fmt}"))
    )


def _read_sector_chain(
    sectors: bytes, sector_size: int, allocation_table: bytes, sector: int
) -> bytes:
    """Read the sector chain that starts at ``sector``."""
    chunks = {}
    while sector != _END_OF_CHAIN:
        if sector in chunks:
            raise CorruptDocument("a chain of sectors loops")
        chunks[sector] = _slice_bytes(sectors, sector * sector_size, sector_size)
        [sector] = _unpack(allocation_table, 4 * sector, "I")
    return b"".join(chunks.values())


class _CompoundFile:
    """Reader for the streams in an OLE compound file."""

    def __init__(self, content: bytes):
        self._size = 4096 if _unpack(content, 0x1E, "H") == (12,) else 512
        self._sectors = content[self._size :]
        n_fat_sectors, directory_sector, self._first_mini_successor, difat_sector = (
            _unpack(content, 0x2C, "2I8xI4xI")
        )
        _slice_bytes(self._sectors, 0, n_fat_sectors * self._size)
        fat_sectors = _unpack(content, 0x4C, f"{_HEADER_DIFAT_ENTRIES}I")
        while len(fat_sectors) < n_fat_sectors:
            *difat_entries, difat_sector = _unpack(
                self._sectors, difat_sector * self._size, f"{self._size // 4}I"
            )
            fat_sectors += tuple(difat_entries)
        self._successors = b"".join(
            _slice_bytes(self._sectors, n * self._size, self._size)
            for n in fat_sectors[:n_fat_sectors]
        )
        self._directory = self._read(directory_sector)

    def stream(self, name: str) -> bytes:
        """Read the named stream, preferring a top-level stream to one in an embedded document."""
        encoded_name = f"{name}\0".encode("utf-16-le")
        entry_offsets = (
            *self._top_entries(),
            *range(0, len(self._directory), _DIRECTORY_ENTRY_BYTES),
        )
        if (
            entry_offset := next(
                (
                    offset
                    for offset in entry_offsets
                    if self._directory.startswith(encoded_name, offset)
                ),
                None,
            )
        ) is None:
            raise CorruptDocument(f"the stream {name} is missing")
        start_sector, length = _unpack(self._directory, entry_offset + 116, "2I")
        if length >= _MINI_STREAM_LIMIT:
            return _slice_bytes(self._read(start_sector), 0, length)
        mini_sectors = self._read(*_unpack(self._directory, 116, "I"))
        return _slice_bytes(
            _read_sector_chain(
                mini_sectors,
                _MINI_SECTOR_BYTES,
                self._read(self._first_mini_successor),
                start_sector,
            ),
            0,
            length,
        )

    def _read(self, start_sector: int) -> bytes:
        return _read_sector_chain(
            self._sectors, self._size, self._successors, start_sector
        )

    def _top_entries(self) -> set[int]:
        """Return the directory offsets of the root's children by traversing their left/right sibling tree."""
        visited = set()
        stack = list(_unpack(self._directory, 76, "I"))
        while stack:
            if (offset := stack.pop() * _DIRECTORY_ENTRY_BYTES) < len(
                self._directory
            ) and offset not in visited:
                visited.add(offset)
                stack += _unpack(self._directory, offset + 68, "2I")
        return visited
