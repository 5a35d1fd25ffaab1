"""Tests for the side output tables that queries write. The malformed bodies and rows are synthetic."""

import csv
from collections import Counter

from docketry.plans import corpus, documents, feeds, ledgers, listings
from docketry.sources.store import read_published
from tests.support import (
    FILES_URL,
    make_file_response,
    at,
    bag,
    docx,
    listing,
    page,
    paragraph,
    make_feed_response,
    write_data_folder,
)


def run(spark, tmp_path, query, **tables):
    """Run a query on the given tables and return its result and a function that reads its output tables."""
    result_df = query(
        spark, write_data_folder(tmp_path / "data", **tables), f"{tmp_path}/out"
    )
    return result_df, lambda name, *columns: bag(
        spark.read.parquet(f"{tmp_path}/out/{name}"), *columns
    )


def listed(pos, path):
    return {
        "page_id": "p",
        "pos": pos,
        "source": "bills",
        "record_id": pos,
        "file_path": path,
        "archived_at": at(),
    }


def test_invalid_responses_are_stored_with_rejection_reason(spark, tmp_path):
    spoofed_body = '{"value":[]},{"_end_of_text":true}]} junk'
    rejected = {
        None: "no_body",
        "{": "malformed",
        spoofed_body: "malformed",
        "{}": "no_value",
    }
    responses = [
        make_feed_response(number, body)
        for number, body in enumerate([*rejected, page([])])
    ]
    _, read_output = run(
        spark, tmp_path, feeds.page_validation, feed_responses=responses
    )
    assert read_output("rejected", "body", "verdict") == Counter(rejected.items())


def test_format_report_counts_all_pages_and_rejects_empty_bodies(spark, tmp_path):
    responses = [
        make_feed_response(n, listing(f"{n}.pdf"), source=name)
        for n, name in enumerate(["bills", "_retry", "a/b", ""])
    ]
    responses += [make_feed_response(8, None), make_feed_response(9, "")]
    result_df, read_output = run(
        spark, tmp_path, corpus.format_report, feed_responses=responses
    )
    assert bag(result_df, "source", "n_files") == {("bills", 4): 1}
    assert read_output("rejected", "page_id", "reason") == {
        ("bills/8", "no_body"): 1,
        ("bills/9", "no_body"): 1,
    }


def test_records_without_file_path_are_rejected(spark, tmp_path):
    _, read_output = run(
        spark,
        tmp_path,
        listings.enrich_manifest,
        manifest=[listed(0, "a.doc"), listed(1, None)],
    )
    assert read_output("rejected", "page_id", "pos") == {("p", 1): 1}


def test_compacted_quarantine_contains_only_unreleased_documents(spark, tmp_path):
    manifest = [listed(0, f"{FILES_URL}a.doc")]
    names = [("a.doc",), ("a.doc",), ("unlisted.doc",), (None,)]
    _, read_output = run(
        spark, tmp_path, ledgers.quarantine_review, manifest=manifest, quarantine=names
    )
    assert read_output("compacted", "doc_name") == {("a.doc",): 1}


def test_feed_scan_reports_unfinished_ranges(spark, tmp_path):
    responses = [
        make_feed_response(1, page([], "a")),
        make_feed_response(2, page([]), range_id=2),
    ]
    _, read_output = run(spark, tmp_path, feeds.feed_scan, feed_responses=responses)
    assert read_output("unfinished_ranges", "range_id", "end_state", "stop_token") == {
        (1, "missing", "a"): 1
    }


def test_extracted_texts_are_stored(spark, tmp_path):
    responses = [
        make_file_response(1, "a.docx", docx(paragraph("words"))),
        make_file_response(2, "b.docx", b"<html>"),
    ]
    _, read_output = run(
        spark, tmp_path, documents.docx_text_extraction, file_responses=responses
    )
    assert read_output("texts", "source", "doc_name", "text") == {
        ("bills", "a.docx", "words\r"): 1
    }


def test_rerun_overwrites_annotated_corpus(spark, tmp_path):
    for content, sources in ((b"old", ["bills", "plenum"]), (b"new", ["bills"])):
        files = [("a.doc.txt", source, at(), content) for source in sources]
        _, read_output = run(spark, tmp_path, corpus.annotated_corpus, text_files=files)
    assert read_output("texts", "source", "text", "term") == {("bills", "new", -1): 1}
    assert bag(
        read_published(spark, f"{tmp_path}/out/texts"), "source", "text", "term"
    ) == {("bills", "new", -1): 1}


def test_error_log_append_is_idempotent_for_valid_and_rejected_rows(spark, tmp_path):
    files = [(5, 1, "error", "bills", at(), "doc,error\n{},Timeout\nonly one field\n")]
    for _ in range(2):
        result_df, read_output = run(
            spark, tmp_path, ledgers.error_log_append, ledger_files=files
        )
        assert bag(result_df, "doc", "error") == {("{}", "Timeout"): 1}
        assert read_output("error_log_rejected", "file_id", "reason") == {
            (5, "wrong_field_count"): 1
        }


def test_log_export_sorts_newest_first_and_distinguishes_empty_from_null(
    spark, tmp_path, scattered
):
    log = [
        (1, "bills", number, kind, "", None, at(number))
        for number, kind in ((2, ""), (9, None), (4, 'a,\n"b"'))
    ]
    result_df, _ = run(spark, tmp_path, ledgers.download_log_export, download_log=log)
    assert bag(result_df) == Counter(log)
    files = sorted(tmp_path.glob("out/load=0/source=bills/*.csv"))
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]
    assert [row["record_id"] for row in rows] == ["9", "4", "2"]
