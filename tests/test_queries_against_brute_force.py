"""Check that queries which decode files or CSV match a pure-Python reference implementation exactly."""

import hashlib
import json
import re
from collections import Counter

from docketry.plans import audits, corpus, documents, feeds, ledgers, streams
from tests.brute_force import (
    ReferenceIngest,
    count_words,
    group_rows,
    classify_file_response,
    ledger_rows,
    build_manifest_rows,
    parse_page_records,
    read_docx,
    follow_pagination,
)
from tests.support import bag, read_rows


def test_ingest(spark, any_data_dir):
    assert bag(corpus.corpus_ingest(spark, any_data_dir)) == Counter(
        ReferenceIngest(any_data_dir).run()
    )


def test_ingest_rerun(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    counts = Counter((run, row[2], row[4]) for run in (1, 2) for row in reference.run())
    assert bag(corpus.corpus_ingest_rerun(spark, any_data_dir)) == Counter(
        (*key, n) for key, n in counts.items()
    )


def test_streaming_ingest_restart(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    reference.run()
    assert bag(streams.corpus_ingest_restart(spark, any_data_dir)) == Counter(
        reference.log
    )


def test_build_and_report(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    written_counts = Counter(row[2] for row in reference.run() if row[4] == "ok")
    expected = Counter()
    for feed in reference.feeds:
        files = [
            content
            for (source, _), content in reference.files.items()
            if source == feed
        ]
        size = sum(map(len, files))
        expected[
            feed,
            written_counts[feed],
            len(files),
            size,
            round(size / 2**20),
            sum(map(count_words, files)),
        ] += 1
    assert bag(corpus.corpus_build_and_report(spark, any_data_dir)) == expected


def test_resumable_crawl(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    responses_by_range = group_rows(reference.responses, "range_id")
    ranges = {
        row["range_id"]: row["source"] for row in read_rows(any_data_dir, "feed_ranges")
    }
    crawls = {
        range_id: follow_pagination(responses_by_range[range_id])
        for range_id, source in ranges.items()
        if source in reference.feeds
    }
    pages_by_position = {
        (n, range_id): row
        for range_id, (pages, *_) in crawls.items()
        for n, row in enumerate(pages)
    }
    reference.responses = [
        pages_by_position[position] for position in sorted(pages_by_position)
    ]
    reference.run()
    expected = Counter()
    for range_id, (pages, *final_state) in crawls.items():
        ids, n_records = {row["response_id"] for row in pages}, sum(
            len(parse_page_records(row["body"])) for row in pages
        )
        word_counts = [entry[5] or 0 for entry in reference.log if entry[2] in ids]
        counts = (
            len(pages),
            n_records,
            len(word_counts),
            sum(map(bool, word_counts)),
            sum(word_counts),
        )
        expected[range_id, ranges[range_id], *counts, *final_state] += 1
    assert bag(corpus.resumable_crawl(spark, any_data_dir)) == expected
    unfinished = {(row[0], *row[-2:]): 1 for row in expected if row[-2] != "complete"}
    assert (
        bag(
            feeds.next_crawl_ranges(spark, any_data_dir),
            "range_id",
            "end_state",
            "stop_token",
        )
        == unfinished
    )


def test_download_log_preserves_full_records(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    reference.run()
    expected = Counter(
        (
            *entry[:2],
            entry[4],
            name,
            value if isinstance(value, str) else json.dumps(value, separators=",:"),
        )
        for entry, record in zip(reference.log, reference.logged_records)
        for name, value in record.items()
        if value is not None
    )
    assert (
        bag(corpus.download_log_records(spark, any_data_dir).dropna().drop("logged_at"))
        == expected
    )


def test_download_log_with_a_column_per_field(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    reference.run()
    new = sorted(
        zip(reference.log, reference.logged_records), key=lambda pair: -pair[0][2]
    )
    ledger_entries = [
        pair for pair in ledger_rows(any_data_dir, "download") if is_download(pair[1])
    ]
    ledger_entries.sort(
        key=lambda pair: (pair[0]["written_at"], pair[0]["file_id"]), reverse=True
    )
    old = read_rows(any_data_dir, "download_log")
    old.sort(
        key=lambda row: (
            row["record_id"],
            row["file_path"],
            row["kind"] is not None,
            row["kind"],
        )
    )
    old.sort(key=lambda row: row["logged_at"], reverse=True)
    entries = [(entry[0], record) for entry, record in new] + [
        (file["source"], row) for file, row in ledger_entries
    ]
    entries += [
        (
            row["source"],
            dict(Id=row["record_id"], FilePath=row["file_path"], Kind=row["kind"]),
        )
        for row in old
    ]
    expected, row_numbers = Counter(), Counter()
    for source, record in entries:
        fields = {
            name: value if isinstance(value, str | None) else json.dumps(value)
            for name, value in record.items()
        }
        expected.update(
            (source, row_numbers[source], name, text)
            for name, text in fields.items()
            if text
        )
        row_numbers[source] += 1
    assert bag(corpus.download_log_field_csv(spark, any_data_dir)) == expected


def is_download(row):
    return re.fullmatch("[+-]?[0-9]+", row.get("Id", "")) and "FilePath" in row


def test_compaction(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    pages = {}
    for row in sorted(
        reference.responses, key=lambda row: (row["received_at"], row["response_id"])
    ):
        if parse_page_records(row["body"]) is not None:
            pages[row["range_id"], json.loads(row["body"]).get("odata.nextLink")] = (
                row["source"],
                row["body"].encode(),
            )
    stored_originals = read_rows(any_data_dir, "stored_originals")
    originals = {
        (row["source"], row["doc_name"]): row["content"] for row in stored_originals
    }
    for row in sorted(
        read_rows(any_data_dir, "file_responses"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    ):
        if row["http_status"] == 200:
            originals[row["source"], row["url"].rpartition("/")[2]] = row["content"]
    log_tables = ("download_log", "error_log", "quarantine")
    row_counts = Counter(
        (name, row.get("source", ""))
        for name in log_tables
        for row in read_rows(any_data_dir, name)
    )
    for row in audits.stale_texts(spark, any_data_dir).toArrow().to_pylist():
        source, name, response = (
            row["source"],
            row["file_path"].rpartition("/")[2],
            reference.answers.get(row["file_path"]),
        )
        if is_word(row) and name not in reference.quarantine:
            outcome, text = classify_file_response(response)
            row_counts["download_log", source] += 1
            row_counts["error_log", source] += outcome == "error"
            row_counts["quarantine", ""] += outcome == "corrupt"
            if outcome not in ("error", "http_error"):
                originals[source, name] = response["content"]
            if text:
                reference.files[source, row["file_name"]] = text.encode()
    stored = [("pages", *page) for page in pages.values()]
    for table, files in (("originals", originals), ("texts", reference.files)):
        stored += [
            (table, source, content or b"") for (source, _), content in files.items()
        ]
    sizes = [
        (*key, len(rows), sum(len(row[2]) for row in rows))
        for key, rows in group_rows(stored, 0, 1).items()
    ]
    expected = Counter(
        sizes + [(*key, n_rows, None) for key, n_rows in (+row_counts).items()]
    )
    assert bag(corpus.corpus_compaction(spark, any_data_dir)) == expected


def test_crawled_corpus_backlog(spark, any_data_dir, tmp_path):
    reference = ReferenceIngest(any_data_dir)
    reference.run()
    pages = group_rows(read_rows(any_data_dir, "manifest"), "source", "page_id")
    for row in sorted(
        reference.responses, key=lambda row: (row["received_at"], row["response_id"])
    ):
        if (records := parse_page_records(row["body"])) is not None:
            next_link = json.loads(row["body"]).get("odata.nextLink")
            page_id = (
                f"last_json_{row['range_id']}"
                if next_link is None
                else next_link.replace("?$skiptoken=", "_")
            )
            pages[row["source"], page_id] = [
                {
                    "source": row["source"],
                    "pos": pos,
                    "file_path": record.get("FilePath"),
                }
                for pos, record in enumerate(records)
            ]
    log = {(row[0], row[1], row[4]) for row in reference.log} | {
        (row["source"], row["file_path"].rpartition("/")[2], row["status"])
        for row in read_rows(any_data_dir, "download_log")
    }
    failed = {
        entry[:2] for entry in log if entry[2] in ("blank", "http_error", "error")
    }
    failed |= set(bag(ledgers.retry_queue(spark, any_data_dir), "source", "doc_name"))
    failed -= {(source, name.replace(".txt", "")) for source, name in reference.files}
    counts = {}
    for source, term, name in group_rows(
        filter(is_word, build_manifest_rows(pages)), "source", "term", "doc_name"
    ):
        extracted = (source, f"{name}.txt") in reference.files
        quarantined = name in reference.quarantine
        states = [
            extracted,
            quarantined,
            (source, name, "no_decoder") in log,
            (source, name) in failed,
            True,
        ]
        counts.setdefault((source, term), [0] * 5)[states.index(True)] += 1
    expected = {
        (*key, sum(n), *n[:2], sum(n[2:]), *n[2:]): 1
        for key, n in counts.items()
        if key[0] in reference.feeds
    }
    assert (
        bag(corpus.crawled_corpus_report(spark, any_data_dir, str(tmp_path)))
        == expected
    )
    retries = bag(
        spark.read.parquet(f"{tmp_path}/reports/retry_queue"), "source", "doc_name"
    )
    assert retries == {
        document: 1 for document in failed if document[1] not in reference.quarantine
    }
    n_rows = sum(
        row.n_rows
        for row in spark.read.parquet(f"{tmp_path}/reports/record_counts").collect()
    )
    assert n_rows == sum(len({row["pos"] for row in rows}) for rows in pages.values())


def is_word(row):
    return row["file_path"].rpartition(".")[2] in ("doc", "DOC", "docx", "DOCX")


def test_stale_text_refresh(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    expected = Counter()
    for row in audits.stale_texts(spark, any_data_dir).toArrow().to_pylist():
        file_key = (row["source"], row["file_name"])
        path = row["file_path"]
        outcome, text = classify_file_response(reference.answers.get(path))
        if not is_word(row) or path.rpartition("/")[2] in reference.quarantine:
            outcome = "corrupted" if is_word(row) else "unsupported_format"
            text = None
        content = text.encode() if text else reference.files[file_key]
        modified_at = (
            reference.answers[path]["fetched_at"] if text else row["modified_at"]
        )
        expected[
            *file_key,
            path,
            outcome,
            modified_at,
            len(content),
            hashlib.sha256(content).hexdigest(),
        ] += 1
    assert count_log_entries(corpus.stale_text_refresh(spark, any_data_dir)) == expected


def test_annotated_corpus(spark, any_data_dir, tmp_path):
    reference = ReferenceIngest(any_data_dir)
    rows = build_manifest_rows(
        group_rows(read_rows(any_data_dir, "manifest"), "source", "page_id")
    )
    rows = sorted(
        rows, key=lambda row: (row["archived_at"], row["page_id"], row["pos"])
    )
    listings = {(row["source"], f"{row['doc_name']}.txt"): row for row in rows}
    sessions_df = feeds.plenum_session_table(spark, any_data_dir)
    committees_df = feeds.committee_table(spark, any_data_dir)
    owners = {
        ("plenum", row.session_id): (row.name, row.term, row.started_at)
        for row in sessions_df.collect()
    }
    owners |= {
        ("committees", row.committee_id): (row.name, row.term, None)
        for row in committees_df.collect()
    }
    expected, unusable = Counter(), Counter()
    for file_key, content in reference.files.items():
        if file_key[0] in reference.feeds and count_words(content):
            row = listings.get(file_key, {"term": -1})
            record = map(row.get, ("record_id", "owner_id", "kind", "title", "term"))
            expected[
                *file_key,
                content.decode(),
                *record,
                *owners.get((file_key[0], row.get("owner_id")), [None] * 3),
            ] += 1
        elif file_key[0] in reference.feeds:
            unusable[file_key] += 1
    assert bag(corpus.annotated_corpus(spark, any_data_dir, str(tmp_path))) == expected
    assert (
        bag(spark.read.parquet(f"{tmp_path}/unusable_files"), "source", "file_name")
        == unusable
    )


def test_docx_extraction(spark, any_data_dir):
    responses = read_rows(any_data_dir, "file_responses")
    docx_responses = [
        row
        for row in responses
        if row["http_status"] == 200 and row["url"].lower().endswith(".docx")
    ]
    expected = Counter(
        (row["fetch_id"], *read_docx(row["content"])) for row in docx_responses
    )
    assert bag(documents.docx_text_extraction(spark, any_data_dir)) == expected


def test_failure_routing(spark, any_data_dir):
    destinations = {"ok": "texts", "corrupt": "quarantine", "error": "error_log"}
    expected = Counter(
        (
            row["fetch_id"],
            row["source"],
            row["url"].rpartition("/")[2],
            status,
            destinations.get(status),
        )
        for row in read_rows(any_data_dir, "file_responses")
        for status, _ in [classify_file_response(row)]
    )
    assert bag(documents.route_failures(spark, any_data_dir)) == expected


def count_log_entries(df):
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


def test_download_log_append(spark, any_data_dir):
    old = [(*row.values(), False) for row in read_rows(any_data_dir, "download_log")]
    new = [
        (
            file["batch_id"],
            file["source"],
            int(row["Id"]),
            row.get("Kind"),
            row["FilePath"],
        )
        + (None, file["written_at"], True)
        for file, row in ledger_rows(any_data_dir, "download")
        if is_download(row)
    ]
    assert count_log_entries(
        ledgers.download_log_append(spark, any_data_dir)
    ) == Counter(old + new)


def test_error_log_append(spark, any_data_dir):
    old = [(*row.values(), False) for row in read_rows(any_data_dir, "error_log")]
    new = [
        (
            file["batch_id"],
            file["source"],
            row.get("doc"),
            row.get("error"),
            file["written_at"],
            True,
        )
        for file, row in ledger_rows(any_data_dir, "error")
    ]
    assert count_log_entries(ledgers.error_log_append(spark, any_data_dir)) == Counter(
        old + new
    )


def test_quarantine_append(spark, any_data_dir):
    old = Counter(row["doc_name"] for row in read_rows(any_data_dir, "quarantine"))
    new = Counter(
        row.get("doc_name") for _, row in ledger_rows(any_data_dir, "quarantine")
    )
    new.update(
        row["doc_name"]
        for row in read_rows(any_data_dir, "word_contents")
        if row["body"] is None
    )
    expected = Counter(
        (name, old[name], new[name]) for name in old | new if name is not None
    )
    assert bag(ledgers.quarantine_append(spark, any_data_dir)) == expected


def test_decoding_stored_originals(spark, any_data_dir):
    reference = ReferenceIngest(any_data_dir)
    reference.run()
    expected = Counter()
    for source, name, _, path, status, _ in reference.log:
        if status == "no_decoder" and not (
            reference.answers[path]["content"] or b""
        ).startswith((b"\xd0\xcf", b"{\\rtf")):
            status, text, _ = read_docx(reference.answers[path]["content"])
            expected[source, name, status, text and len(text.split())] += 1
    assert bag(corpus.stored_original_decoding(spark, any_data_dir)) == expected
