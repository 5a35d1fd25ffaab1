"""Tests for lossless record parsing and schema inference from record fields. All records are synthetic."""

import csv
import json
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from docketry.functions.odata import record_fields
from docketry.jobs.field_log import export_field_log, read_field_log
from docketry.jobs.tabulation import read_feed_table, tabulate_feeds
from docketry.operators.pages import parse_responses
from docketry.plans import corpus
from docketry.sources.corpus import Corpus
from tests.support import (
    FILES_URL,
    at,
    bag,
    create_df,
    page,
    make_feed_response,
    write_data_folder,
)

NUMBERS = [
    "12345678.5",
    "0.0001",
    "12345678901234567.891",
    "1.50",
    "1E+5",
    "-2e-400",
    "-0",
    "-0.0",
    "9" * 50,
    "7",
]


def create_responses_df(spark, *bodies, source="bills"):
    return create_df(
        spark,
        "feed_responses",
        [make_feed_response(n, body, source=source) for n, body in enumerate(bodies)],
    )


def test_download_log_preserves_numeric_literals(spark, tmp_path):
    values = {f"N{index}": number for index, number in enumerate(NUMBERS)} | {
        "Nested": '{"a":[0.10,"0.10",true]}'
    }
    json_fields = "".join(f'"{name}" :\n{value} , ' for name, value in values.items())
    body = f'{{"value": [{{{json_fields}"Title": "a\\\\\\": 1.50, [2.0]", "FilePath": "{FILES_URL}16/a.doc"}}]}}'
    data_dir = write_data_folder(tmp_path, feed_responses=[make_feed_response(1, body)])
    actual = dict(
        corpus.download_log_records(spark, data_dir)
        .select("field_name", "field_value")
        .collect()
    )
    assert actual == values | {
        "Title": 'a\\": 1.50, [2.0]',
        "FilePath": f"{FILES_URL}16/a.doc",
    }


def test_preserving_numeric_literals_does_not_accept_malformed_json(spark):
    rng = random.Random(0)
    tokens = [
        "".join(rng.choices('01.e-+", ', k=rng.randint(1, 6))) for _ in range(3000)
    ] + ["{1.5: 2}", '1.5"a"']
    bodies = [f'{{"value": [1.5, {token}]}}' for token in tokens]

    def is_valid_json(body):
        try:
            return bool(json.loads(body))
        except ValueError:
            return False

    parsed_df = parse_responses(create_responses_df(spark, *bodies))
    assert bag(parsed_df, "body", "valid") == Counter(
        (body, is_valid_json(body)) for body in bodies
    )


def test_preserves_numeric_literal_after_very_long_value(spark):
    record = json.dumps(
        {"Title": '"\\' * 200_000, "List": [1] * 200_000, "Size": 0.0001}
    )
    assert (
        spark.range(1).select(record_fields(lit(record))["Size"]).first()[0] == "0.0001"
    )


def test_mixed_value_types_widen_column_type(spark, tmp_path):
    columns = {
        "Flag": (["true", "false", "null"], "boolean", [True, False, None]),
        "Id": (["1", '"-2"', str(2**63 - 1)], "bigint", [1, -2, 2**63 - 1]),
        "id": (["1", '"2"', "2.5e1"], "double", [1.0, 2.0, 25.0]),
        "Huge": (["1", "2", str(2**63)], "double", [1.0, 2.0, 2.0**63]),
        "Quoted": (["1", "2.50", '"2.5"'], "string", ["1", "2.50", "2.5"]),
        "Padded": (["1", '"007"', '" 1"'], "string", ["1", "007", " 1"]),
        "a.b `c`": (["true", '"true"', '""'], "string", ["true", "true", ""]),
        "_pos": (["true", "1", "0"], "string", ["true", "1", "0"]),
        "Nested": (
            ["[1.10]", '{"a":false}', '"\\u05d0"'],
            "string",
            ["[1.10]", '{"a":false}', "א"],
        ),
        "load": (["null"] * 3, "string", [None] * 3),
    }
    records = [
        ",".join(f'"{name}":{column[0][row]}' for name, column in columns.items())
        for row in range(3)
    ]
    profile_df = tabulate_feeds(
        create_responses_df(spark, *[f'{{"value":[{{{text}}}]}}' for text in records]),
        str(tmp_path),
    )
    assert dict(profile_df.select("column_name", "column_type").collect()) == {
        n: c[1] for n, c in columns.items()
    }
    assert bag(profile_df.filter("column_name = 'Id'")) == {
        ("bills", "Id", "bigint", 3, 3, 3, "-2", str(2**63 - 1)): 1
    }
    table = pq.read_table(
        tmp_path / "tables/load=0/feed=bills", partitioning=None
    ).sort_by("__response_id")
    assert table.to_pydict() == {"__response_id": [0, 1, 2], "__pos": [0] * 3} | {
        n: c[2] for n, c in columns.items()
    }
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_tabulation_keeps_sparse_fields_rejects_non_objects_and_overwrites_on_rerun(
    spark, tmp_path
):
    tabulate_feeds(create_responses_df(spark, page([{}]), source="gone"), str(tmp_path))
    non_objects = [None, 1.5, '{"Id": 1}', [{"Id": 1}]]
    responses_df = create_responses_df(
        spark,
        *[page([{"Id": 1}] * 100)] * 30,
        page([*non_objects, {}, {"Rare": 0.5}]),
        "<html>",
    )
    profile_df = tabulate_feeds(responses_df, str(tmp_path))
    assert set(bag(profile_df, "column_name", "n_records", "n_values")) == {
        ("Id", 3002, 3000),
        ("Rare", 3002, 1),
    }
    assert bag(
        read_feed_table(spark, str(tmp_path), "bills").dropna(subset="Rare")
    ) == {(30, 5, None, 0.5): 1}
    assert [table.name for table in tmp_path.glob("tables/*/feed=*")] == ["feed=bills"]
    rejected = bag(
        spark.read.parquet(f"{tmp_path}/rejected"), "response_id", "pos", "reason"
    )
    assert rejected == {(30, pos, "not_an_object"): 1 for pos in range(4)} | {
        (31, None, "malformed"): 1
    }
    with pytest.raises(ValueError, match="more than 1 fields"):
        tabulate_feeds(responses_df, str(tmp_path), max_columns=1)


def test_field_log_exports_ordered_part_files_with_same_header(
    spark, tmp_path, scattered
):
    kinds = [None, ' a,"b" ', "cr\rlf\nboth\r\n", ""]
    log = [
        (1, "bills", number, kinds[number % 4], f"{number}.doc", None, at(number))
        for number in range(40)
    ]
    files = [
        (
            5,
            1,
            "download",
            "bills",
            at(),
            "Id,FilePath,id\n+7,x.doc,lower\nseven,y.doc,z\n",
        )
    ]
    stored_corpus = Corpus(
        spark,
        f"{tmp_path}/corpus",
        {"download_log": create_df(spark, "download_log", log)},
    )
    export_field_log(stored_corpus, str(tmp_path))
    export_field_log(
        stored_corpus,
        str(tmp_path),
        create_df(spark, "ledger_files", files),
        part_bytes=200,
    )

    rows, part_files = [], sorted(tmp_path.glob("csv/*/bills_docs_download_log.txt/*"))
    for part_file in part_files:
        with part_file.open(newline="") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        assert header == [
            "FilePath",
            "Id",
            "Kind",
            "id",
        ] and part_file.read_bytes().endswith(b"\r\n")
        rows += part_rows
    assert len(part_files) > 3
    assert rows == [["x.doc", "+7", "", "lower"]] + [
        [row[4], str(row[2]), row[3] or "", ""] for row in log[::-1]
    ]
    non_empty_cells = {
        ("bills", n, name, cell): 1
        for n, row in enumerate(rows)
        for name, cell in zip(header, row)
        if cell
    }
    assert bag(read_field_log(spark, str(tmp_path))) == non_empty_cells
    assert bag(spark.read.parquet(f"{tmp_path}/rejected"), "file_id", "line") == {
        (5, "seven,y.doc,z"): 1
    }
