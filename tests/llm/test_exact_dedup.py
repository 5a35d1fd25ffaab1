"""Test exact deduplication based on content-defined chunking."""

import pytest
from pyspark.sql.functions import col

from docketry.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from docketry.llm.queries import exact_copies
from docketry.llm.queries_sql import EXACT_COPIES
from docketry.runtime import materialize
from tests.llm.support import (
    assert_agrees_with_sql,
    collect_by_id,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a\n",
    "😀" * 700,
    "." * 3000,
    "x" * 200_000,
    generate_text(0, 60_000),
]


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [*EDGE_CASE_TEXTS, "new start " + EDGE_CASE_TEXTS[-1]]
    rows_by_id = collect_by_id(
        documents(spark, texts).select(
            "doc_id", split_into_chunks(col("text")).alias("chunks")
        )
    )
    assert ["".join(rows_by_id[doc_id].chunks) for doc_id in range(len(texts))] == texts
    assert (
        max(len(chunk) for row in rows_by_id.values() for chunk in row.chunks)
        <= 64 * 256
    )
    original_chunks, edited_chunks = (
        set(rows_by_id[doc_id].chunks) for doc_id in (len(texts) - 2, len(texts) - 1)
    )
    assert len(original_chunks) > 100 and len(edited_chunks - original_chunks) <= 2


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_groups_are_exact_despite_hash_collisions(spark, hash_bits):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[2:],
        edited(EDGE_CASE_TEXTS[-1], 0, 1),
        *map(str, range(20)),
        *["hot"] * 40,
    ]
    ids_by_text = {
        text
        or "": [
            doc_id
            for doc_id, other in enumerate(texts)
            if (other or "") == (text or "")
        ]
        for text in texts
    }
    result_df = find_exact_duplicates(
        with_conflicting_columns(documents(spark, texts)), hash_bits
    )
    assert bag(result_df, "doc_id", "keep_id", "group_size", "kept") == {
        (doc_id, ids[-1], len(ids), doc_id == ids[-1]): 1
        for ids in ids_by_text.values()
        for doc_id in ids
    }


def test_null_ids_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (3, "a"),
                (3, "a"),
                (None, "a"),
                (None, "b"),
                (3, "c"),
                (5, None),
                (4, ""),
            ],
        )
    )
    duplicates_df = find_exact_duplicates(docs_df).filter("group_size = 3")
    assert bag(duplicates_df, "doc_id", "keep_id", "kept") == {
        (3, 3, True): 1,
        (3, 3, False): 1,
        (None, 3, False): 1,
    }
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert bag(deduplicated_df, "doc_id", "text") == {
        (3, "a"): 1,
        (None, "b"): 1,
        (3, "c"): 1,
        (5, None): 1,
    }


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_exact_duplicates(
        materialize(documents(spark, ["a", "b", "a"]))
    )
    assert (
        "Exchange hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert bag(deduplicated_df, "doc_id", "text") == {(1, "b"): 1, (2, "a"): 1}


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, data_dir):
    assert_agrees_with_sql(exact_copies(spark, data_dir), EXACT_COPIES, data_dir)
