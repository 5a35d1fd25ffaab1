"""Tests for decoding binary Word files. All files are synthetic, and some are deliberately corrupt."""

import random
import struct
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry import cli
from docketry.operators.downloads import as_deliveries
from docketry.plans.corpus import stored_originals_backfill
from docketry.sources.binary_word import decode_binary_word
from docketry.sources.corpus import Corpus
from docketry.sources.data_folder import DataFolder
from docketry.sources.decoders import CorruptDocument, UnsupportedDocument
from tests.support import (
    FILES_URL,
    LEGACY_BYTES,
    at,
    bag,
    docx,
    paragraph,
    read_rows,
    write_data_folder,
)

END, FREE = 0xFFFFFFFE, 0xFFFFFFFF


def pack_uint32s(numbers):
    return b"".join(struct.pack("<I", number) for number in numbers)


def build_shuffled_sectors(streams, sector_size, rng):
    """Return the sectors of all streams in random order, their allocation table, and each stream's start sector."""
    chunks = [
        [
            data[start : start + sector_size]
            for start in range(0, len(data), sector_size)
        ]
        for data in streams
    ]
    free_ids = rng.sample(range(n_sectors := sum(map(len, chunks))), n_sectors)
    sectors = [b""] * n_sectors
    fat = [FREE] * n_sectors
    start_ids = []
    for stream_chunks in chunks:
        chain = [*(free_ids.pop() for _ in stream_chunks), END]
        start_ids.append(chain[0])
        for chunk, (sector_id, next_id) in zip(stream_chunks, pairwise(chain)):
            sectors[sector_id], fat[sector_id] = (
                chunk.ljust(sector_size, b"\0"),
                next_id,
            )
    return b"".join(sectors), pack_uint32s(fat), start_ids


def entry(name, start_sector, size, right=FREE, child=FREE):
    prefix = name.encode("utf-16-le").ljust(68, b"\0") + pack_uint32s(
        [FREE, right, child]
    )
    return prefix.ljust(116, b"\0") + pack_uint32s([start_sector, size, 0])


def make_compound_file(streams, rng):
    """Build a compound file whose directory lists ``streams`` after an embedded document's empty stream."""
    mini_streams = {name: data for name, data in streams.items() if len(data) < 4096}
    regular_streams = {
        name: data for name, data in streams.items() if name not in mini_streams
    }
    mini_sectors, mini_fat, mini_start_ids = build_shuffled_sectors(
        mini_streams.values(), 64, rng
    )
    sectors, fat, start_ids = build_shuffled_sectors(
        [mini_sectors, mini_fat, *regular_streams.values()], 512, rng
    )
    start_by_name = dict(
        zip([*mini_streams, *regular_streams], mini_start_ids + start_ids[2:])
    )
    directory = entry("Root Entry", start_ids[0], len(mini_sectors), child=2) + entry(
        "WordDocument", END, 0
    )
    for right, (name, data) in zip((3, FREE), streams.items()):
        directory += entry(name, start_by_name[name], len(data), right)

    directory_sector = len(sectors) // 512
    fat = fat + pack_uint32s([END])
    fat_ids = range(directory_sector + 1, directory_sector + 1 - (-len(fat) // 512))
    difat = [
        pack_uint32s(fat_ids[start : start + 127]).ljust(508, b"\xff")
        for start in range(109, len(fat_ids), 127)
    ]
    difat = b"".join(
        entries + pack_uint32s([fat_ids.stop + index + 1])
        for index, entries in enumerate(difat)
    )
    fields = pack_uint32s(
        [
            len(fat_ids),
            directory_sector,
            0,
            4096,
            start_ids[1],
            0,
            fat_ids.stop,
            0,
            *fat_ids[:109],
        ]
    )
    header = (LEGACY_BYTES[:8].ljust(0x2C, b"\0") + fields).ljust(512, b"\xff")
    return (
        header
        + sectors
        + directory.ljust(512, b"\0")
        + fat.ljust(512 * len(fat_ids), b"\xff")
        + difat
    )


def units(text):
    return len(text.encode("utf-16-le")) // 2


def make_word_file(
    body, boxes=(), seed=0, flags=0x200, version=193, table_name="1Table"
):
    """Build a Word file with shuffled pieces separated by deleted text, and a page header before its text boxes."""
    rng = random.Random(seed)
    box_texts = [*boxes, "\r"] if boxes else []
    stories = [body, "", "page header\r", "", "", "", "".join(box_texts)]
    text = "".join(stories)
    pieces = [
        text[start:end]
        for start, end in pairwise(
            sorted({0, len(text), *rng.sample(range(len(text)), 4)})
        )
    ]
    main_stream, offsets = bytearray(1024), {}
    for piece in rng.sample(pieces, len(pieces)):
        main_stream += b"deleted!"
        cp1252_bytes = piece.encode("cp1252", "ignore")
        offsets[piece] = (
            2 * len(main_stream) | 1 << 30
            if len(cp1252_bytes) == len(piece)
            else len(main_stream)
        )
        main_stream += (
            cp1252_bytes
            if len(cp1252_bytes) == len(piece)
            else piece.encode("utf-16-le")
        )

    piece_table = pack_uint32s(accumulate(map(units, pieces), initial=0))
    piece_table += b"".join(struct.pack("<2xI2x", offsets[piece]) for piece in pieces)
    clx = b"\x01\x03\x00abc\x02" + pack_uint32s([len(piece_table)]) + piece_table
    box_table = (
        pack_uint32s(accumulate(map(units, box_texts), initial=0))
        + bytes(22 * len(box_texts))
        if boxes
        else b""
    )
    struct.pack_into("<2xH6xH", main_stream, 0, version, flags)
    struct.pack_into("<7I", main_stream, 0x4C, *map(units, stories))
    struct.pack_into("<2I", main_stream, 0x1A2, 0, len(clx))
    struct.pack_into("<2I", main_stream, 0x25A, len(clx), len(box_table))
    return make_compound_file(
        {"WordDocument": bytes(main_stream), table_name: clx + box_table}, rng
    )


TEXTS = st.text("ab €é\r\a\vשלום😀", max_size=40)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([1, 200]), st.lists(TEXTS, max_size=3), st.integers())
def test_body_and_text_boxes_round_trip(text, n_repeats, boxes, seed):
    expected = [story.replace("\a", "\r\a") for story in (text * n_repeats, *boxes)]
    assert decode_binary_word(make_word_file(text * n_repeats, boxes, seed)) == (
        expected[0],
        expected[1:],
    )


def test_decodes_file_whose_allocation_table_overflows_header():
    body = "מילה " * 1_700_000
    assert decode_binary_word(make_word_file(body, flags=0, table_name="0Table")) == (
        body,
        [],
    )


@pytest.mark.parametrize(
    "content",
    [
        LEGACY_BYTES,
        make_word_file("cut")[:-1],
        make_word_file("secret", flags=0x300),
        make_word_file("lost", table_name="0Table"),
    ],
    ids=["filler", "cut", "encrypted", "no table"],
)
def test_unreadable_file_raises_corrupt_document(content):
    with pytest.raises(CorruptDocument):
        decode_binary_word(content)


@pytest.mark.parametrize(
    "content", [b"{\\rtf1 x}", make_word_file("old", version=104)], ids=["rtf", "older"]
)
def test_other_formats_raise_unsupported_document(content):
    with pytest.raises(UnsupportedDocument):
        decode_binary_word(content)


def test_single_byte_corruption_decodes_or_raises_document_error():
    valid_file = make_word_file("some words\r", ["boxed\r"])
    outcomes = Counter()
    for offset in range(len(valid_file)):
        for byte in (valid_file[offset] ^ 0xFF, valid_file[offset] ^ 1):
            try:
                outcomes[
                    decode_binary_word(
                        valid_file[:offset] + bytes([byte]) + valid_file[offset + 1 :]
                    )[0]
                ] += 1
            except (CorruptDocument, UnsupportedDocument):
                outcomes[None] += 1
    assert [outcome for outcome, _ in outcomes.most_common(2)] == ["some words\r", None]


def test_backfill_adds_only_missing_texts(spark, tmp_path):
    files = {
        "new.doc": make_word_file("body\r", [" \r", "one\r", "two\r"]),
        "unlogged.txt.DOC": docx(paragraph("renamed")),
        "blank.doc": make_word_file("\r"),
        "secret.doc": make_word_file("secret", flags=0x300),
        "rich.doc": b"{\\rtf1 x}",
        "done.doc": make_word_file("newer\r"),
        "blocked.doc": make_word_file("blocked\r"),
    }
    data_dir = write_data_folder(
        tmp_path,
        stored_originals=[
            (name, "bills", 1, f"{FILES_URL}16/{name}", at(), content)
            for name, content in files.items()
        ],
        text_files=[
            ("done.doc.txt", "bills", at(), b"older"),
            ("new.doc.txt", "plenum", at(), b"elsewhere"),
        ],
        download_log=[
            (0, "bills", 7, "draft", f"{FILES_URL}16/new.doc", "no_decoder", at())
        ]
        * 2,
        quarantine=[("blocked.doc",), (None,)],
    )
    data = DataFolder(spark, data_dir)
    out_dir = f"{tmp_path}/corpus"
    Corpus(
        spark,
        out_dir,
        data.state() | {"originals": as_deliveries(data["stored_originals"])},
    ).adopt()
    for _ in range(2):
        cli.main(["backfill", out_dir])

    corpus = Corpus(spark, out_dir)
    assert sorted(
        bag(
            corpus.read("text_files").filter("source = 'bills'"), "file_name", "content"
        ).elements()
    ) == [
        ("done.doc.txt", b"older"),
        ("new.doc.txt", b"body\r one\r\ntwo\r"),
        ("unlogged.txt.DOC.txt", b"renamed\r"),
    ]
    assert sorted(
        bag(
            corpus.read("download_log").filter("load >= 0"),
            "load",
            "doc_name",
            "status",
            "record_id",
        )
    ) == [
        (0, "blank.doc", "blank", None),
        (0, "new.doc", "ok", 7),
        (0, "secret.doc", "corrupt", None),
        (0, "unlogged.txt.DOC", "ok", None),
        (1, "blank.doc", "blank", None),
    ]
    assert bag(corpus.read("quarantine").filter("load >= 0"), "doc_name") == {
        ("secret.doc",): 1
    }


def test_backfill_processes_each_pending_original_once(spark, any_data_dir):
    extracted = {
        (row["source"], row["file_name"])
        for row in read_rows(any_data_dir, "text_files")
    }
    quarantined = {row["doc_name"] for row in read_rows(any_data_dir, "quarantine")}
    pending = {
        (row["source"], row["doc_name"]): row["content"]
        for row in read_rows(any_data_dir, "stored_originals")
        if (row["source"], f"{row['doc_name']}.txt") not in extracted
        and row["doc_name"] not in quarantined
    }
    result = stored_originals_backfill(spark, any_data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(pending)
    binary_statuses = Counter(
        row.status for row in result if pending[row[:2]].startswith(LEGACY_BYTES[:8])
    )
    assert (
        binary_statuses.keys() <= {"ok", "blank", "corrupt"}
        and binary_statuses["ok"] >= 0.75 * binary_statuses.total()
    )
    assert all(
        row.n_words == len(row.text.split()) and "�" not in row.text
        for row in result
        if row.text
    )
