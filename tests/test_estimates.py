"""Tests that estimates stay within their error bounds and models beat their baselines on held-out rows."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import desc

from docketry.jobs import models
from docketry.operators.estimates import (
    daily_path_sketches,
    distinct_paths_to_date,
    sample_files,
)
from docketry.plans import estimates
from docketry.plans.documents_sql import FETCH_QUEUE
from docketry.plans.shared_sql import LISTED_CTE, ARCHIVE_ORDER_DESC
from docketry.sources.data_folder import DataFolder
from tests.brute_force import count_words, group_rows
from tests.support import FILES_URL, assert_matches_sql, at, bag, create_df, read_rows


def test_distinct_path_estimates_are_within_five_percent(spark, any_data_dir):
    by_source = group_rows(
        (
            row
            for row in read_rows(any_data_dir, "manifest")
            if row["file_path"] is not None
        ),
        "source",
    )
    result = estimates.approx_distinct_documents(spark, any_data_dir).collect()
    assert len(result) == len(
        {
            (source, row["archived_at"].date())
            for source in by_source
            for row in by_source[source]
        }
    )
    for source, day, n_rows, approx_daily, approx_cumulative in result:
        daily_paths = [
            row["file_path"]
            for row in by_source[source]
            if row["archived_at"].date() == day.date()
        ]
        cumulative_paths = {
            row["file_path"]
            for row in by_source[source]
            if row["archived_at"].date() <= day.date()
        }
        assert n_rows == len(daily_paths)
        assert (approx_daily, approx_cumulative) == pytest.approx(
            (len(set(daily_paths)), len(cumulative_paths)), rel=0.05
        )


def test_sketches_merge_across_crawls(spark):
    def build_sketch(*paths):
        rows = [
            {"source": "bills", "file_path": path, "archived_at": at()}
            for path in paths
        ]
        return daily_path_sketches(create_df(spark, "manifest", rows))

    merged = distinct_paths_to_date(
        build_sketch("", "a", "b").union(build_sketch("b", "c", None))
    )
    assert bag(merged, "n_rows", "approx_paths", "approx_paths_to_date") == {
        (5, 4, 4): 1
    }


def test_quantile_rank_error_is_within_half_a_percent(spark, any_data_dir):
    files = group_rows(read_rows(any_data_dir, "text_files"), "source")
    result = estimates.approx_length_quantiles(spark, any_data_dir).collect()
    assert len(result) == 6 * len(files)
    for source, pct, n_files, *quantiles in result:
        assert n_files == len(files[source])
        for quantile, size_fn in zip(quantiles, (count_words, len)):
            sizes = [size_fn(row["content"]) for row in files[source]]
            assert quantile in sizes
            assert 100 * fmean(size < quantile for size in sizes) <= pct + 0.5
            assert 100 * fmean(size <= quantile for size in sizes) >= pct - 0.5


def test_sampled_word_estimate_is_within_ten_percent(spark, any_data_dir, tmp_path):
    files = group_rows(read_rows(any_data_dir, "text_files"), "source")
    result = estimates.sampled_word_estimate(
        spark, any_data_dir, str(tmp_path)
    ).collect()
    assert {row.source for row in result} == set(files)
    for source, n_files, n_bytes, n_sampled, approx_words in result:
        contents = [row["content"] for row in files[source]]
        assert (n_files, n_bytes) == (len(contents), sum(map(len, contents)))
        assert n_sampled == min(n_files, max(200, math.ceil(n_files / 10)))
        assert approx_words == pytest.approx(
            sum(map(count_words, contents)), rel=0.1 if n_sampled < n_files else 0
        )
    assert spark.read.parquet(str(tmp_path)).count() == sum(
        row.n_sampled for row in result
    )


def test_sample_is_independent_of_row_order(spark, data_dir, scattered):
    files = DataFolder(spark, data_dir).text_sizes()
    reordered = files.repartition(5).sortWithinPartitions(desc("n_bytes"))
    assert bag(sample_files(files)) == bag(sample_files(reordered))


def test_term_model(spark, any_data_dir, tmp_path):
    result = estimates.term_imputation(spark, any_data_dir, str(tmp_path))
    roles_sql = f"""
        WITH {LISTED_CTE}
        SELECT source, record_id,
            CASE WHEN record_term IS NULL THEN 'predict' WHEN record_id % 5 = 0 THEN 'test' ELSE 'train' END AS role,
            record_term AS own_term
        FROM listed QUALIFY row_number() OVER (PARTITION BY source, record_id ORDER BY {ARCHIVE_ORDER_DESC}) = 1"""
    assert_matches_sql(result.drop("predicted_term"), roles_sql, any_data_dir)

    rows = result.collect()
    by_role = group_rows(rows, "role")
    assert {row.predicted_term for row in rows} <= {
        row.own_term for row in by_role["train"]
    }
    if len(by_role["test"]) >= 100:
        manifest = sorted(
            read_rows(any_data_dir, "manifest"),
            key=lambda r: (r["archived_at"], r["page_id"], r["pos"]),
        )
        positions = {
            (row["source"], row["record_id"]): (
                row["source"],
                row["page_id"],
                row["pos"],
            )
            for row in manifest
        }
        baseline_terms = {}
        for row in sorted(by_role["train"], key=lambda row: positions[row[:2]]):
            baseline_terms.setdefault(positions[row[:2]][:2], row.own_term)
        model_accuracy = fmean(
            row.predicted_term == row.own_term for row in by_role["test"]
        )
        baseline_accuracy = fmean(
            baseline_terms.get(positions[row[:2]][:2], -1) == row.own_term
            for row in by_role["test"]
        )
        assert model_accuracy >= baseline_accuracy
        assert_scores(spark, tmp_path, model_accuracy, baseline_accuracy)


def test_failure_model(spark, any_data_dir, tmp_path):
    result = estimates.download_failure_model(spark, any_data_dir, str(tmp_path))
    roles_sql = """
        SELECT source, record_id, CASE WHEN record_id % 5 = 0 THEN 'test' ELSE 'train' END AS role,
            NOT bool_or(status = 'ok') AS failed
        FROM download_log WHERE status IS NOT NULL GROUP BY source, record_id"""
    assert_matches_sql(result.drop("p_fail"), roles_sql, any_data_dir)

    rows = result.collect()
    by_role = group_rows(rows, "role")
    assert all(0 <= row.p_fail <= 1 for row in rows)
    if len(by_role["test"]) >= 100:
        failure_rate = fmean(row.failed for row in by_role["train"])
        model_brier = fmean((row.p_fail - row.failed) ** 2 for row in by_role["test"])
        baseline_brier = fmean(
            (failure_rate - row.failed) ** 2 for row in by_role["test"]
        )
        assert model_brier < baseline_brier
        assert_scores(spark, tmp_path, model_brier, baseline_brier)


def test_every_pending_download_is_scored(spark, any_data_dir):
    scored = estimates.rated_fetch_queue(spark, any_data_dir).filter(
        "p_fail BETWEEN 0 AND 1"
    )
    queue_sql = f"SELECT source, doc_name, file_path FROM ({FETCH_QUEUE})"
    assert_matches_sql(
        scored.select("source", "doc_name", "file_path"), queue_sql, any_data_dir
    )


def test_saved_model_scores_new_downloads(spark, tmp_path):
    statuses = {"scan": "blank", "minutes": "ok"}
    kinds = enumerate(list(statuses) * 20)
    log = create_df(
        spark,
        "download_log",
        [(1, "bills", n, kind, "a.doc", statuses[kind], at()) for n, kind in kinds],
    )
    models.predict_failures(log, str(tmp_path))
    pending = [("bills", kind, "b.doc") for kind in (*statuses, None)]
    queue = create_df(spark, "source string, kind string, file_path string", pending)
    failure_probs = {
        row.kind: row.p_fail
        for row in models.score_downloads(queue, str(tmp_path)).collect()
    }
    assert (
        failure_probs["minutes"]
        < 0.1
        < failure_probs[None]
        < 0.9
        < failure_probs["scan"]
    )


def test_size_model(spark, any_data_dir, tmp_path):
    result = estimates.backlog_size_model(spark, any_data_dir, str(tmp_path))
    roles_sql = f"""
        WITH {LISTED_CTE}
        SELECT d.source, doc_name,
            CASE WHEN max(content) IS NULL THEN 'predict' WHEN min(record_id) % 5 = 0 THEN 'test' ELSE 'train' END
                AS role,
            max(octet_length(content)) AS n_bytes
        FROM listed d LEFT JOIN text_files t ON t.source = d.source AND file_name = doc_name || '.txt'
        WHERE is_word GROUP BY d.source, doc_name"""
    assert_matches_sql(result.drop("predicted_bytes"), roles_sql, any_data_dir)

    rows = result.collect()
    by_role = group_rows(rows, "role")
    assert all(0 <= row.predicted_bytes < math.inf for row in rows)
    backlog = (
        spark.read.parquet(f"{tmp_path}/backlog").filter("n_documents > 0").collect()
    )
    assert {row.source: row.n_documents for row in backlog} == Counter(
        row.source for row in by_role["predict"]
    )
    if len(by_role["test"]) >= 100:
        mean_log_bytes = fmean(math.log1p(row.n_bytes) for row in by_role["train"])
        model_mae = fmean(
            abs(math.log1p(row.predicted_bytes) - math.log1p(row.n_bytes))
            for row in by_role["test"]
        )
        baseline_mae = fmean(
            abs(mean_log_bytes - math.log1p(row.n_bytes)) for row in by_role["test"]
        )
        assert model_mae < baseline_mae
        assert_scores(spark, tmp_path, model_mae, baseline_mae)


def assert_scores(spark, out_dir, model_score, baseline_score):
    scores = spark.read.parquet(f"{out_dir}/scores").first()
    assert (scores.model, scores.baseline) == pytest.approx(
        (model_score, baseline_score)
    )


def test_models_without_training_rows_predict_null(spark, tmp_path):
    path = f"{FILES_URL}16/a.doc"
    manifest = create_df(
        spark, "manifest", [("p", 0, "bills", 5, None, None, None, path, None, at())]
    )
    log = create_df(spark, "download_log", [(1, "bills", 5, None, path, "ok", at())])
    texts = create_df(spark, "text_files", [("a.doc.txt", "bills", at(), b"x")])
    assert bag(models.impute_terms(manifest, f"{tmp_path}/a"), "predicted_term") == {
        (None,): 1
    }
    assert bag(models.predict_failures(log, f"{tmp_path}/b"), "p_fail") == {(None,): 1}
    assert bag(
        models.predict_sizes(manifest, texts, f"{tmp_path}/c"), "predicted_bytes"
    ) == {(None,): 1}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    paths = {1: f"{FILES_URL}16/a.doc", 5: f"{FILES_URL}20/b.doc"}
    manifest = create_df(
        spark,
        "manifest",
        [("p", n, "bills", n, 1, None, None, paths[n], at(), at()) for n in paths],
    )
    statuses = {1: "ok", 5: "error"}
    log = create_df(
        spark,
        "download_log",
        [(1, "bills", n, None, paths[n], statuses[n], at()) for n in paths],
    )
    texts = create_df(
        spark,
        "text_files",
        [
            ("a.doc.txt", "bills", at(), b"abc"),
            ("b.doc.txt", "bills", at(), b"x" * 999),
        ],
    )
    assert bag(models.impute_terms(manifest, f"{tmp_path}/a"), "predicted_term") == {
        (16,): 2
    }
    failure_predictions = models.predict_failures(log, f"{tmp_path}/b").collect()
    assert [row.p_fail for row in failure_predictions] == pytest.approx(
        [0, 0], abs=0.01
    )
    size_predictions = models.predict_sizes(manifest, texts, f"{tmp_path}/c").collect()
    assert [row.predicted_bytes for row in size_predictions] == pytest.approx([3, 3])
