"""Test the pipeline end to end on a synthetic corpus with one case per stage."""

import os
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from docketry.llm.byte_bpe import Vocabulary, decode
from docketry.runtime import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, bag


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id bigint, toxic int", []), tmp_path / "labels.parquet"
    )
    return os.fspath(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    rows = [
        (doc_id, generate_text(doc_id, 200), "ab"[doc_id % 2]) for doc_id in range(40)
    ]
    rows += [
        (50, "You idiot. I will hurt you.", "a"),
        (51, rows[0][1], "a"),
        (52, edited(rows[1][1], 0, 2), "b"),
    ]
    rows += [
        rows[2],
        (53, None, None),
        (54, "", "a"),
        (None, generate_text(99, 200), "a"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = [row.doc_id for row in docs_df.select("doc_id").collect()]

    non_toxic_ids = [row[0] for row in rows if row[0] != 50]
    assert sorted(ids_by_stage["toxicity"], key=str) == sorted(non_toxic_ids, key=str)
    assert sorted(ids_by_stage["exact_dedup"], key=str) == sorted(
        set(non_toxic_ids) - {0, 53}, key=str
    )
    assert sorted(ids_by_stage["near_dedup"], key=str) == sorted(
        set(non_toxic_ids) - {0, 52, 53}, key=str
    )
    assert bag(docs_df.filter("text != ''"), "source") == {
        ("a",): round(41 * 5 / 7),
        ("b",): round(41 * 2 / 7),
    }
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert bag(decode(tokens_df, Vocabulary.from_rank_file())) == bag(
        docs_df.selectExpr("doc_id", "binary(text)")
    )


def test_stages_do_not_truncate_long_texts(spark, folder):
    long_text = generate_text(0, 100_000)
    texts = [
        long_text,
        long_text,
        f"{long_text} end",
        f"{generate_text(1, 100_000)}. I will kill you.",
    ]
    docs_df, ids_by_stage = documents(spark, texts), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage == [[0, 1, 2], [1, 2], [1], [1], [1]]
    assert [
        bytes(row[1]) for row in decode(docs_df, Vocabulary.from_rank_file()).collect()
    ] == [long_text.encode()]


def test_empty_input(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    assert result_df.isEmpty()


def test_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch, capsys):
    calls, intermediate_paths = [], []

    def drop_first(spark, docs_df, sf_dir):
        calls.append("first")
        materialized_df = materialize(docs_df.filter("doc_id > 0"))
        intermediate_paths.extend(
            urlparse(uri).path for uri in materialized_df.inputFiles()
        )
        return materialized_df

    def fail_once(spark, docs_df, sf_dir):
        calls.append("second")
        return docs_df.filter("doc_id > 1" if len(calls) > 2 else "doc_id div 0 > 1")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    rows = [(doc_id, "text", "en", "web") for doc_id in range(4)]
    out_dir = os.fspath(tmp_path / "out")
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.main([folder, out_dir])
    corpus_pipeline.main([folder, out_dir])
    assert calls == ["first", "second", "second"]
    assert capsys.readouterr().out.splitlines()[-2:] == ["first\t3", "second\t2"]
    assert intermediate_paths and not any(map(os.path.exists, intermediate_paths))


@pytest.mark.parametrize(
    ("name", "schema", "row"),
    [
        ("documents", DOCUMENT_SCHEMA, (1, "text", "en", "web")),
        ("labels", "doc_id bigint, toxic int", (1, 1)),
    ],
    ids=["documents", "labels"],
)
def test_resume_rejects_changed_input(
    spark, folder, tmp_path, monkeypatch, name, schema, row
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    corpus_pipeline.run_with_checkpoints(spark, folder, f"{folder}/out")
    pq.write_table(create_arrow_table(schema, [row]), tmp_path / f"{name}.parquet")
    with pytest.raises(ValueError, match="other documents, labels or ranks"):
        corpus_pipeline.run_with_checkpoints(spark, folder, f"{folder}/out")
