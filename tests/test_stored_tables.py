"""Tests for persisted job outputs and idempotent writes."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from docketry.jobs import ledgers, merges
from docketry.jobs.archive import archive_feeds, merge_pages
from docketry.jobs.documents import (
    backfill_texts,
    export_and_verify_texts,
    load_text_corpus,
    text_store,
)
from docketry.jobs.reports import report_archive_folder, report_volume
from docketry.runtime import materialize, shared_root
from docketry.sources.data_folder import DataFolder
from docketry.sources.ledger_csv import parse_csv, read_csv_ledger
from docketry.sources.loose_files import (
    export_pages,
    read_page_files,
    read_text_folders,
)
from docketry.sources.page_archive import PageArchive
from docketry.sources.store import Table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    FEEDS,
    FILES_URL,
    at,
    bag,
    create_df,
    listing,
    page,
    make_feed_response,
    write_data_folder,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return DataFolder(
        spark,
        write_data_folder(
            tmp_path_factory.mktemp("tables"), **generate_edge_case_tables()
        ),
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/numbers", "id bigint")
    table.append(spark.range(1), load=0)
    with pytest.raises(Exception, match="lost"):
        table.append(
            spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull()), load=1
        )
    assert bag(table.read()) == {(0, 0): 1}
    table.append(spark.range(5, 6), load=1)
    table.append(spark.range(7, 8), load=1)
    assert bag(table.read()) == {(0, 0): 1, (5, 1): 1}


def test_materialize_writes_under_shared_root(spark):
    assert all(
        shared_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_missing_state_tables_are_empty(spark, tmp_path):
    assert all(df.isEmpty() for df in DataFolder(spark, str(tmp_path)).state().values())


def test_page_archive_is_independent_of_batching_and_load_order(spark, data, tmp_path):
    responses = data["feed_responses"]
    bulk_archive = PageArchive(spark, f"{tmp_path}/a")
    incremental_archive = PageArchive(spark, f"{tmp_path}/b")
    merge_pages(bulk_archive, responses)
    merge_pages(incremental_archive, responses.filter(col("received_at") > at(30)))
    merge_pages(incremental_archive, responses.filter(col("received_at") <= at(30)))
    merge_pages(incremental_archive, responses)
    archives = [
        df.drop("load", "body_load")
        for df in (
            incremental_archive.current(),
            bulk_archive.current(),
            incremental_archive.read(),
        )
    ]
    assert bag(archives[0]) == bag(archives[1]) == bag(archives[2])


def test_unchanged_page_body_is_not_rewritten(spark, tmp_path):
    archive = PageArchive(spark, str(tmp_path))
    bodies = [page([{"Id": record_id}]) for record_id in (1, 1, 2, 2, 1)]
    for response_id, body in enumerate(bodies):
        merge_pages(
            archive,
            create_df(spark, "feed_responses", [make_feed_response(response_id, body)]),
        )
        assert bag(archive.current(), "response_id", "body") == {(response_id, body): 1}
    assert sorted(bag(archive.read().dropna(subset="body"), "load")) == [
        (0,),
        (2,),
        (4,),
    ]


def test_metadata_archive_reports_counts_and_unfinished_ranges(spark, tmp_path):
    ranges = create_df(
        spark,
        "feed_ranges",
        [(1, "bills", " 3\r\n", "?$skiptoken=a"), (2, "bills", "<html>", None)],
    )
    initial_responses = [
        make_feed_response(1, page([{}], "a")),
        make_feed_response(2, page([{}], "b"), "a"),
        make_feed_response(3, "{", "b"),
    ]
    archive = archive_feeds(
        create_df(spark, "metadata_responses", initial_responses),
        ranges,
        str(tmp_path),
        starts=ranges,
    )
    assert bag(archive, "page_name", "body") == {("bills_b", page([{}], "b")): 1}
    assert bag(
        spark.read.parquet(f"{tmp_path}/declared_counts"), "n_declared", "n_undeclared"
    ) == {(3, 1): 1}
    unfinished_ranges = spark.read.parquet(f"{tmp_path}/unfinished_ranges").drop("load")
    assert set(bag(unfinished_ranges)) == {(1, "stalled", "b"), (2, "missing", None)}

    all_responses = [
        *initial_responses,
        make_feed_response(4, page([{}, {}], "b"), "a"),
        make_feed_response(5, page([]), "b"),
    ]
    archive = archive_feeds(
        create_df(spark, "metadata_responses", all_responses), ranges, str(tmp_path)
    )
    assert bag(archive, "page_name", "n_records") == {
        ("bills_a", 1): 1,
        ("bills_b", 2): 1,
        ("last_json", 0): 1,
    }
    archive_feeds(
        create_df(spark, "metadata_responses", all_responses), ranges, str(tmp_path)
    )
    assert PageArchive(spark, str(tmp_path)).read().filter("load = 2").isEmpty()


def test_crawl_merges_are_idempotent(data, tmp_path):
    page_store, record_store = (
        make_store(data["manifest"], str(tmp_path))
        for make_store in (merges.manifest_store, merges.record_store)
    )
    for merge, store in (
        (merges.replace_pages, page_store),
        (merges.upsert_records, record_store),
    ):
        assert not merge(store, data["feed_responses"]).isEmpty()
        assert merge(store, data["feed_responses"]).isEmpty()


def test_empty_page_deletes_rows_from_previous_version(spark, tmp_path):
    rows = [
        (page_id, 0, "bills", 1, None, None, None, None, None, at(99))
        for page_id in ("bills_1L", "bills_2L")
    ]
    store = merges.manifest_store(create_df(spark, "manifest", rows), str(tmp_path))
    merges.replace_pages(
        store,
        create_df(spark, "feed_responses", [make_feed_response(1, page([], "1L"))]),
    )
    assert bag(merges.read_merged_manifest(store), "page_id", "action") == {
        ("bills_2L", "kept"): 1
    }


def test_text_backfill_is_idempotent(spark, data, tmp_path):
    store = text_store(spark, str(tmp_path))
    assert not backfill_texts(store, data["word_contents"]).isEmpty()
    assert backfill_texts(store, data["word_contents"]).isEmpty()


def test_ledger_files_are_applied_once_and_read_newest_first(spark, data, tmp_path):
    log = ledgers.Ledger(spark, str(tmp_path), "download_log")
    files = data["ledger_files"]
    ledgers.append_downloads(log, files.filter("file_id = 0"))
    ledgers.append_downloads(log, files)
    ids = [row.record_id for row in log.read(newest_first=True).collect()]
    assert (sorted(ids[:2]), sorted(ids[2:])) == ([5, 8], [1, 2, 2])
    assert bag(log.rejected.read(), "file_id") == {(0,): 3, (1,): 2, (2,): 1}


def test_quarantine_inputs_are_applied_once_and_export_as_csv(spark, data, tmp_path):
    quarantine = ledgers.Ledger(spark, str(tmp_path), "quarantine", data["quarantine"])
    ledgers.append_quarantined(quarantine, data["ledger_files"], data["word_contents"])
    first_run_rows = bag(quarantine.read())
    ledgers.append_quarantined(quarantine, data["ledger_files"], data["word_contents"])
    assert bag(quarantine.read()) == first_run_rows
    export_dir = ledgers.export_quarantine(quarantine.read(), f"{tmp_path}/csv")
    exported_df = read_csv_ledger(spark, export_dir, ledgers.QUARANTINE_CSV)
    assert bag(exported_df) == bag(quarantine.read().select("doc_name").dropna())


def test_parse_csv_does_not_truncate_long_quoted_values(spark):
    value = 'a "quote",\r\n' * 50_000
    files = create_df(
        spark, "content string", [('doc,error\n"' + value.replace('"', '""') + '",x',)]
    )
    assert bag(parse_csv(files, ledgers.ERROR_CSV), "doc", "error", "ragged") == {
        (value, "x", False): 1
    }


def test_format_report_writes_sorted_csv_and_rejected_rows(spark, tmp_path):
    second_term_page = page([{"FilePath": f"{FILES_URL}2/c.tif"}])
    bodies = [
        listing("a.pdf", None, "b.DOC"),
        second_term_page,
        second_term_page,
        "{",
        json.dumps({"value": []}),
        page([]),
    ]
    (tmp_path / "json").mkdir()
    for index, body in enumerate(bodies):
        (tmp_path / "json" / f"{index}.json").write_text(body)
    report_archive_folder(
        f"{tmp_path}/json", create_df(spark, "feeds", FEEDS), str(tmp_path)
    )

    [summary_path] = tmp_path.glob("summary_csv/load=0/feed=bills/*.csv")
    expected_lines = [
        ",term,file_format,n_files,source",
        "0,2,tif,1,bills",
        "1,16,doc,1,bills",
        "2,16,pdf,1,bills",
    ]
    assert summary_path.read_text().splitlines() == expected_lines
    assert set(bag(spark.read.parquet(f"{tmp_path}/record_counts").drop("load"))) == {
        ("bills", 4, 3),
        (None, 4, 3),
    }
    rejected_rows = spark.read.parquet(f"{tmp_path}/rejected").collect()
    rejections = {
        (Path(row.page_id).name, row.pos, row.reason) for row in rejected_rows
    }
    assert rejections == {
        ("0.json", 1, "no_path"),
        ("3.json", None, "malformed"),
        ("4.json", None, "no_source"),
    }


def test_invalid_utf8_files_are_reported(spark, tmp_path):
    files = create_df(
        spark,
        "text_files",
        [("a.txt", "bills", at(), b"a\rb"), ("b.txt", "bills", at(), b"\xff")],
    )
    report_volume(files, create_df(spark, "feeds", FEEDS), str(tmp_path))
    load_text_corpus(files, str(tmp_path))
    for table in ("unreadable_files", "invalid_files"):
        assert bag(spark.read.parquet(f"{tmp_path}/{table}"), "file_name") == {
            ("b.txt",): 1
        }
    assert bag(spark.read.parquet(f"{tmp_path}/texts"), "text") == {("a\rb",): 1}


def test_text_export_preserves_file_names_and_rejects_invalid_paths(spark, tmp_path):
    valid_names = ["a b%20#?.doc.txt", "שלום.doc.txt", "c.gz"]
    invalid_keys = [
        ("../../escape.txt", "bills"),
        ("x" * 256, "bills"),
        ("escape.txt", "../up"),
    ]
    out_dir = tmp_path / "out"
    for content in (b"a longer first text", b"a\r\nb\r"):
        rows = [
            (*file_key, at(), content)
            for file_key in [(name, "bills") for name in valid_names] + invalid_keys
        ]
        assert export_and_verify_texts(
            create_df(spark, "text_files", rows), str(out_dir)
        ).count() == len(valid_names)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert spark.read.parquet(f"{out_dir}/refused_names/load=1").count() == len(
        invalid_keys
    )
    exported_rows = bag(
        read_text_folders(spark, str(out_dir)), "source", "file_name", "content"
    )
    assert exported_rows == {("bills", name, b"a\r\nb\r"): 1 for name in valid_names}


def test_text_export_uses_filesystem_name_length_limit(spark, tmp_path):
    max_length_name = "x" * os.pathconf(tmp_path, "PC_NAME_MAX")
    rows = [
        (name, "bills", at(), b"") for name in (max_length_name, f"{max_length_name}x")
    ]
    assert bag(
        export_and_verify_texts(create_df(spark, "text_files", rows), str(tmp_path)),
        "path",
    ) == {(f"bills_extracted_texts/{max_length_name}",): 1}
    assert bag(spark.read.parquet(f"{tmp_path}/refused_names"), "refusal") == {
        ("File name too long",): 1
    }


def test_empty_and_hidden_files_are_read(spark, tmp_path):
    files = {"a.txt": b"one", "empty.txt": b"", "_x.txt": b"two", ".x.txt": b"three"}
    for folder in ("_bills_extracted_texts", "bills_docs"):
        (tmp_path / folder).mkdir()
        for name, content in files.items():
            (tmp_path / folder / name).write_bytes(content)
    texts = read_text_folders(spark, str(tmp_path))
    assert bag(texts, "source", "file_name", "content") == {
        ("_bills", *file): 1 for file in files.items()
    }
    assert read_page_files(spark, str(tmp_path)).count() == 2 * len(files)


def test_export_pages_writes_all_pages_or_raises(spark, tmp_path):
    schema = "source string, range_id bigint, page_name string, body string"
    rows = [
        (source, 1, "a/b", source) for source in ("bills", "_retry", "a/b", "", "..")
    ]
    export_pages(create_df(spark, schema, rows), str(tmp_path))
    assert bag(read_page_files(spark, str(tmp_path)), "body") == {
        (row[0],): 1 for row in rows
    }
    with pytest.raises(OSError, match="too long"):
        export_pages(
            create_df(spark, schema, [("bills", 1, "x" * 5000, "{}")]), str(tmp_path)
        )
