"""Tests for text extraction. All documents are synthetic, and some are deliberately corrupt."""

import sys
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, split

from docketry.functions.text import MEBIBYTE
from docketry.jobs.attempts import extract_texts
from docketry.jobs.documents import route_downloads, store_originals
from docketry.plans.documents import legacy_doc_extraction
from docketry.sources.decoders import CommandDecoder, CorruptDocument, decode_docx
from tests.support import (
    FILES_URL,
    LEGACY_BYTES,
    make_file_response,
    bag,
    docx,
    create_df,
    make_zip_package,
    paragraph,
    write_data_folder,
)


def text_box(content):
    return f"<w:txbxContent>{content}</w:txbxContent>"


def test_docx_text_follows_document_order():
    body = (
        '<w:p><w:pPr><w:tabs><w:tab w:val="left"/></w:tabs></w:pPr>'
        "<w:r><w:t> a&amp;b </w:t><w:tab/><w:br/></w:r><w:del><w:r><w:delText>gone</w:delText></w:r></w:del></w:p>"
        f"<w:tbl><w:tr><w:tc>{paragraph('cell')}</w:tc></w:tr></w:tbl>"
    )
    assert decode_docx(docx(body)) == (" a&b \t\v\rcell\r\a", [])


def test_text_boxes_are_extracted_once_and_excluded_from_body():
    outer = text_box(paragraph("outer") + text_box(paragraph("inner")))
    body = f"<w:p><mc:AlternateContent><mc:Choice>{outer}</mc:Choice><mc:Fallback>{outer}</mc:Fallback>"
    assert decode_docx(docx(body + "</mc:AlternateContent></w:p>")) == (
        "\r",
        ["outer\r", "inner\r"],
    )


@pytest.mark.parametrize(
    "content",
    [
        b"",
        LEGACY_BYTES,
        docx("<w:p>"),
        docx("")[:-9],
        make_zip_package("a.xml", "<a/>"),
    ],
)
def test_malformed_docx_raises_corrupt_document(content):
    with pytest.raises(CorruptDocument):
        decode_docx(content)


def test_flipped_byte_preserves_text_or_raises_corrupt_document():
    valid_file = docx(paragraph("some words"))
    outcomes = set()
    for offset in range(len(valid_file)):
        try:
            outcomes.add(
                decode_docx(
                    valid_file[:offset]
                    + bytes([valid_file[offset] ^ 0xFF])
                    + valid_file[offset + 1 :]
                )[0]
            )
        except CorruptDocument:
            outcomes.add(None)
    assert outcomes == {"some words\r", None}


def test_command_decoder():
    uppercase_decoder = CommandDecoder(
        (sys.executable, "-c", "import sys; sys.stdout.write(sys.stdin.read().upper())")
    )
    assert uppercase_decoder(b"words") == ("WORDS", [])
    failing_command = (sys.executable, "-c", "raise SystemExit('unreadable')")
    with pytest.raises(CorruptDocument, match="unreadable"):
        CommandDecoder(failing_command, corrupt_statuses=(1,))(b"")
    with pytest.raises(ChildProcessError, match="unreadable"):
        CommandDecoder(failing_command)(b"")


def test_command_decoder_parses_text_boxes_and_requires_utf8(spark, tmp_path):
    echo_decoder = CommandDecoder(
        (
            sys.executable,
            "-c",
            "import sys; sys.stdout.buffer.write(sys.stdin.buffer.read()[8:])",
        )
    )
    contents = [
        LEGACY_BYTES[:8] + b"body\0one\0 \0two",
        LEGACY_BYTES[:8] + b"caf\xe9",
        b"{\\rtf1  rich",
    ]
    data_dir = write_data_folder(
        tmp_path,
        file_responses=[
            make_file_response(n, f"{n}.doc", data) for n, data in enumerate(contents)
        ],
    )
    assert sorted(
        bag(
            legacy_doc_extraction(spark, data_dir, decoder=echo_decoder),
            "fetch_id",
            "status",
            "text",
        )
    ) == [
        (0, "ok", "body one\ntwo"),
        (1, "error", None),
        (2, "ok", "rich"),
    ]


def test_legacy_files_use_custom_decoder(spark, tmp_path):
    def decoder(content):
        if content.endswith(b"crash"):
            raise RuntimeError("the editor is busy")
        return "body", ["\r", "boxed"]

    contents = [
        LEGACY_BYTES,
        LEGACY_BYTES + b"crash",
        docx(paragraph("renamed")),
        b"{\\rtf1 x}",
        b"<html>",
        None,
    ]
    responses = [
        make_file_response(fetch_id, f"{fetch_id}.DOC", content)
        for fetch_id, content in enumerate(contents)
    ]
    data_dir = write_data_folder(
        tmp_path,
        file_responses=[
            *responses,
            make_file_response(8, "a.doc", b"x", 404),
            make_file_response(9, "a.pdf", b""),
        ],
    )
    assert sorted(
        bag(
            legacy_doc_extraction(spark, data_dir, decoder=decoder),
            "fetch_id",
            "status",
            "text",
        )
    ) == [
        (0, "ok", "body boxed"),
        (1, "error", None),
        (2, "ok", "renamed\r"),
        (3, "ok", "body boxed"),
        (4, "corrupt", None),
        (5, "corrupt", None),
    ]
    assert bag(
        legacy_doc_extraction(spark, data_dir).where("fetch_id < 2"), "status"
    ) == {("no_decoder",): 2}


@pytest.mark.parametrize(("file_bytes", "text_bytes"), [(MEBIBYTE, 1), (1, MEBIBYTE)])
def test_worker_memory_is_bounded_for_large_files_and_texts(
    spark, file_bytes, text_bytes
):
    def decoder(content):
        # Arrow imports pandas when it first builds an array; keep that import out of the measurement.
        pa.array([1])
        tracemalloc.start()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if content.startswith(b"99"):
            tracemalloc.stop()
        return f"{allocated_bytes} {content[:2].decode()} {'x' * text_bytes}", []

    responses = spark.range(0, 100, 1, 1).selectExpr(
        "id",
        "'a.doc' AS file_path",
        "200 AS http_status",
        "'' AS error",
        f"binary(id || space({file_bytes})) content",
    )
    original_conf = spark.conf.getAll
    words = split("text", " +")
    results = (
        extract_texts(responses, {"doc": decoder})
        .select("id", words[1], length(words[2]), words[0])
        .collect()
    )
    assert sorted(row[:3] for row in results) == [
        (n, str(n), text_bytes) for n in range(100)
    ]
    assert max(int(row[3]) for row in results) < 20 * MEBIBYTE
    assert spark.conf.getAll == original_conf


def test_downloads_are_routed_to_tables_by_status(spark, tmp_path):
    responses = [
        make_file_response(1, "ok.docx", docx(paragraph("old"))),
        make_file_response(2, "ok.docx", docx(paragraph("new"))),
        make_file_response(3, "bad.docx", b"<html>"),
        make_file_response(4, "slow.docx", None, None),
        make_file_response(5, "old.doc", LEGACY_BYTES),
        make_file_response(6, "gone.docx", b"not found", 404),
    ]
    route_downloads(create_df(spark, "file_responses", responses), str(tmp_path))

    def read_table(name, *columns):
        return list(bag(spark.read.parquet(f"{tmp_path}/{name}"), *columns).elements())

    assert read_table("texts", "file_name", "content") == [("ok.docx.txt", b"new\r")]
    assert read_table("quarantine", "doc_name") == [("bad.docx",)]
    assert read_table("error_log", "doc") == [
        (f'{{"fetch_id":4,"FilePath":"{FILES_URL}16/slow.docx"}}',)
    ]
    assert read_table("undecoded", "doc_name", "content") == [("old.doc", LEGACY_BYTES)]


def test_error_pages_are_never_stored_as_originals(spark, tmp_path):
    responses = [
        make_file_response(1, "a.doc", b"first"),
        make_file_response(2, "a.doc", b"busy", 503),
        make_file_response(3, "b.doc", b"gone", 404),
    ]
    store_originals(create_df(spark, "file_responses", responses), str(tmp_path))
    assert bag(spark.read.parquet(f"{tmp_path}/originals"), "doc_name", "content") == {
        ("a.doc", b"first"): 1
    }
