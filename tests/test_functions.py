import sys
from datetime import datetime

import pytest
from pyspark.sql.functions import col, struct

from docketry import Rules
from docketry.functions import odata, paths, text
from docketry.functions.values import DAY_SECONDS, strict_cast, period_start
from docketry.operators.pages import validate_responses
from tests.support import FILES_URL, bag, create_df, page, make_feed_response


def evaluate(spark, column_fn, values, sql_type="string"):
    df = create_df(spark, f"n int, value {sql_type}", list(enumerate(values)))
    return [row[1] for row in sorted(df.select("n", column_fn(col("value"))).collect())]


def test_path_rules(spark):
    cases = {
        f"{FILES_URL}16/a.doc": (16, "doc", True),
        f"{FILES_URL}49/a.DOCX": (49, "docx", True),
        f"{FILES_URL}50/a.Doc": (None, "doc", False),
        f"{FILES_URL}0/a.tif": (0, "tif", False),
        f"{FILES_URL}-3/a.rtf": (-3, "rtf", False),
        f"{FILES_URL}007/a.b.pdf": (7, "pdf", False),
        f"{FILES_URL}7.5/a.doc": (None, "doc", True),
        f"{FILES_URL}7\n/a.doc": (None, "doc", True),
        f"{FILES_URL}/MEDIA/14/a.wmv": (None, "wmv", False),
        f"{FILES_URL}16/a.doc?v=2": (16, "doc?v=2", False),
        f"{FILES_URL}16/readme": (16, "org//16/readme", False),
        "https://files.example.org/view.ASPX?id=7": (None, "aspx", False),
        None: (None, None, None),
    }
    results = evaluate(
        spark,
        lambda p: struct(
            paths.own_term(p), paths.file_format(p), paths.is_word_path(p)
        ),
        cases,
    )
    assert results == list(cases.values())


def test_path_prefix_and_term_bound_are_configurable(spark):
    rules = Rules(path_prefix="s3://docs/", term_bound=120)
    values = ["s3://docs/119/a", "s3://docs/120/a", f"{FILES_URL}16/a"]
    assert evaluate(spark, lambda path: paths.own_term(path, rules), values) == [
        119,
        None,
        None,
    ]


def test_word_splitting_matches_python_for_every_code_point(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    whitespace = [character for character in characters if character.isspace()]
    non_whitespace = "x".join(
        character for character in characters if not character.isspace()
    )
    texts = [
        "",
        non_whitespace,
        "".join(whitespace),
        *(f"{space}a{space}b{space}" for space in whitespace),
    ]
    assert evaluate(spark, text.word_count, texts) == [
        len(value.split()) for value in texts
    ]
    assert evaluate(spark, text.has_word, texts) == [
        bool(value.split()) for value in texts
    ]


def test_clean_word_count_skips_tokens_with_only_control_characters(spark):
    assert evaluate(
        spark,
        text.clean_word_count,
        ["a\r\a\r\a", "\aa\ab\a", "\x9f \x00\x7f", "a\x1cb"],
    ) == [1, 1, 0, 2]


def test_utf8_validation_is_strict(spark):
    contents = [
        b"\xef\xbb\xbfa",
        b"\xc0\x80",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"a\xd7",
    ]
    assert evaluate(spark, text.utf8_text, contents, "binary") == [
        "﻿a",
        None,
        None,
        None,
        None,
    ]


def test_whole_mebibytes_rounds_half_to_even(spark):
    assert evaluate(
        spark, text.whole_mebibytes, [2**19, 3 * 2**19, 5 * 2**19], "bigint"
    ) == [0, 2, 2]


def test_record_digest_ignores_order_quoting_and_nulls(spark):
    records = [
        '{"Id": 1, "A": "x"}',
        '{"A": "\\u0078", "B": null, "Id": "1"}',
        '{"Id": 1, "A": "x", "B": ""}',
    ]
    original, equivalent, different = evaluate(
        spark, lambda record: odata.record_digest(odata.record_fields(record)), records
    )
    assert original == equivalent != different


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_timestamps_are_utc_in_any_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    values = [
        "2019-03-04T00:11:12.5",
        "1969-12-31T23:59:59",
        "2019-02-30T10:11:12",
        "2019",
    ]
    days = evaluate(
        spark,
        lambda value: period_start(strict_cast(value, "timestamp"), DAY_SECONDS),
        values,
    )
    assert days == [datetime(2019, 3, 4), datetime(1969, 12, 31), None, None]


def test_page_body_must_be_single_well_formed_json_object(spark):
    # The malformed bodies are synthetic.
    expected_verdicts = {
        page([]) + " \r\n": "valid",
        '{"value": [1, null, [2]]}': "valid",
        page([]) + "}": "malformed",
        page([]) + "]}": "malformed",
        page([]) + ", {}]}": "malformed",
        page([]) + page([]): "malformed",
        '{"value": [{"a": NaN}]}': "malformed",
        '{"other": [1 2], "value": []}': "malformed",
        '{"other": "a\tb", "value": []}': "malformed",
        '"value"': "malformed",
        '{"value": ""}': "no_value",
        "{}": "no_value",
        "": "no_body",
    }
    responses = create_df(
        spark,
        "feed_responses",
        [
            make_feed_response(response_id, body)
            for response_id, body in enumerate(expected_verdicts)
        ],
    )
    assert sorted(bag(validate_responses(responses), "response_id", "verdict")) == list(
        enumerate(expected_verdicts.values())
    )
