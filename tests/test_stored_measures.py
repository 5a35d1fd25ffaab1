"""Check that text metrics are computed at write time, so reports and refreshes do not scan stored text."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from docketry.jobs.compaction import compact_corpus
from docketry.jobs.ingest import Ingest
from docketry.jobs.refresh import refresh_texts
from docketry.operators.downloads import recorded_fetcher
from docketry.operators.volume import measure_files
from docketry.plans import audits, estimates, texts
from docketry.plans.corpus import volume_report
from docketry.sources.corpus import Corpus
from docketry.sources.data_folder import DataFolder
from docketry.sources.store import Table
from docketry.sources.tables import SCHEMAS
from tests.support import (
    FEEDS,
    FILES_URL,
    make_file_response,
    at,
    bag,
    docx,
    create_df,
    listing,
    paragraph,
    make_feed_response,
)

# The second text is deliberately not UTF-8.
EXISTING_TEXT_FILES = [
    ("old.docx.txt", "bills", at(), "שלום\x1cworld".encode()),
    ("broken.docx.txt", "bills", at(), b"one \xff"),
    ("empty.docx.txt", "plenum", at(), b""),
]
EXPECTED_MEASURES = {
    ("old.docx.txt", 14, 2, True): 1,
    ("broken.docx.txt", 5, 0, False): 1,
    ("empty.docx.txt", 0, 0, True): 1,
    ("new.docx.txt", 16, 3, True): 1,
}


def run_ingest(corpus):
    spark = corpus.spark
    files_df = create_df(
        spark,
        "file_responses",
        [make_file_response(1, "new.docx", docx(paragraph("three new words")))],
    )
    responses_df = create_df(
        spark,
        "feed_responses",
        [make_feed_response(1, listing("new.docx", "old.docx"))],
    )
    Ingest(corpus, create_df(spark, "feeds", FEEDS), recorded_fetcher(files_df)).run(
        responses_df
    )


def count_scanned_texts(df):
    """Return the number of stored texts scanned by the last action on ``df``."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "content" in scan.schema().names()
    )


def read_measures(spark, path):
    return measure_files(DataFolder(spark, path).text_store()).select(
        "file_name", "n_bytes", "n_words", "readable"
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    corpus = Corpus(
        spark, path, {"text_files": create_df(spark, "text_files", EXISTING_TEXT_FILES)}
    )
    corpus.adopt()
    run_ingest(corpus)
    return path


@pytest.fixture(scope="module")
def plain_dir(spark, corpus_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plain"))
    for name in ("feeds", "manifest", "text_files", "download_log"):
        DataFolder(spark, corpus_dir)[name].write.parquet(f"{path}/{name}.parquet")
    return path


def test_imported_and_extracted_texts_are_not_rescanned(spark, corpus_dir, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    metrics_df = read_measures(spark, corpus_dir)
    assert (bag(metrics_df), count_scanned_texts(metrics_df)) == (EXPECTED_MEASURES, 0)


@pytest.mark.parametrize(
    "query",
    [
        volume_report,
        texts.running_volume,
        texts.largest_texts,
        texts.volume_per_term,
        audits.document_catalog,
        estimates.approx_length_quantiles,
    ],
)
def test_stored_and_recomputed_metrics_give_same_results(
    spark, corpus_dir, plain_dir, query
):
    assert bag(query(spark, corpus_dir)) == bag(query(spark, plain_dir)) != {}


def test_texts_are_scanned_until_compaction_backfills_missing_metrics(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    table_without_metrics = Table(
        spark, f"{tmp_path}/text_files", SCHEMAS["text_files"], per_source=True
    )
    table_without_metrics.append(
        create_df(spark, "text_files", EXISTING_TEXT_FILES), -1
    )
    run_ingest(Corpus(spark, str(tmp_path)))
    before_df = read_measures(spark, str(tmp_path))
    assert (bag(before_df), count_scanned_texts(before_df)) == (
        EXPECTED_MEASURES,
        len(EXISTING_TEXT_FILES),
    )
    compact_corpus(spark, str(tmp_path))
    after_df = read_measures(spark, str(tmp_path))
    assert (bag(after_df), count_scanned_texts(after_df)) == (EXPECTED_MEASURES, 0)


def test_refresh_reports_stored_digests_without_scanning_texts(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    corpus = Corpus(
        spark,
        str(tmp_path),
        {"text_files": create_df(spark, "text_files", EXISTING_TEXT_FILES)},
    )
    corpus.adopt()
    updated_rows = [
        {"source": "bills", "pos": 0, "file_path": f"{FILES_URL}16/{name}.docx"}
        for name in ("old", "broken")
    ]
    manifest_df = create_df(spark, "manifest", updated_rows).withColumn(
        "updated_at", lit(at(5))
    )
    fetch = recorded_fetcher(
        create_df(
            spark,
            "file_responses",
            [make_file_response(9, "broken.docx", docx(paragraph("mended")))],
        )
    )
    report_df = refresh_texts(corpus, manifest_df, fetch).select(
        "outcome", "n_bytes", "sha256"
    )
    contents = {"error": EXISTING_TEXT_FILES[0][3], "ok": b"mended\r"}
    expected = {
        (outcome, len(text), hashlib.sha256(text).hexdigest()): 1
        for outcome, text in contents.items()
    }
    assert (bag(report_df), count_scanned_texts(report_df)) == (expected, 0)
