"""Builders for small synthetic test inputs, and helpers for comparing results."""

import io
import json
import threading
import zipfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.sources.store import Table
from docketry.sources.tables import SCHEMAS

FILES_URL = "https://files.example.org//"
SERVICE_URL = "https://feed.example.org/svc/"
FEEDS = [
    ("bills", "document"),
    ("plenum", "document"),
    ("petitions", "document"),
    ("committee_list", "metadata"),
]
LEGACY_BYTES = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1 filler"


def at(minutes=0, **kwargs):
    return datetime(2024, 6, 1) + timedelta(minutes=minutes, **kwargs)


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (missing keys become null). ``schema`` is a table name or DDL."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_data_folder(path, **tables):
    """Write a data folder with the given rows. ``feeds`` defaults to ``FEEDS``; other tables default to empty."""
    path.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, ({"feeds": FEEDS} | tables).get(name, [])),
            path / f"{name}.parquet",
        )
    return str(path)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def bag(rows, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def get_plan_nodes(rows):
    """Yield the nodes of a DataFrame's physical plan. Adaptive query execution must be disabled."""
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]


def get_max_plan_metric(rows, name):
    """Execute ``rows`` and return the maximum value of a metric across :func:`get_plan_nodes`."""
    rows.collect()
    node_metrics = [node.metrics() for node in get_plan_nodes(rows)]
    return max(
        metrics.apply(name).value()
        for metrics in node_metrics
        if metrics.contains(name)
    )


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def inject_write_failure(patch, name, from_load=0):
    """Make every append to the named table fail for loads at or after ``from_load``."""
    original_append = Table.append

    def failing_append(table, rows, load=None):
        if table.path.endswith(name) and load >= from_load:
            raise OSError("storage is away")
        return original_append(table, rows, load)

    patch.setattr(Table, "append", failing_append)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by dropping one map task's output from each shuffle as it is written.

    That task is recomputed while the other tasks' output is reused, so a nondeterministic stage
    drops or duplicates rows. Fails if the block exits without any output having been dropped.
    """
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses()
    stop_event = threading.Event()

    def get_shuffle_ids():
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    def drop_map_outputs(existing_ids):
        dropped_ids = set()
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - dropped_ids:
                status = shuffle_statuses.get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().numAvailableMapOutputs()
                    and status.get().mapStatuses()[0]
                ):
                    status.get().removeMapOutput(0, shuffle_server_id)
                    tracker.incrementEpoch()
                    dropped_ids.add(shuffle_id)
        return dropped_ids

    with ThreadPoolExecutor(1) as pool:
        dropped_future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    assert dropped_future.result()


def page(records, next_token=None, source="bills"):
    body = {"odata.metadata": f"{SERVICE_URL}$metadata#{source}", "value": records}
    return json.dumps(
        body
        | (
            {}
            if next_token is None
            else {"odata.nextLink": f"{source}?$skiptoken={next_token}"}
        )
    )


def listing(*names, source="bills", next_token=None):
    """Build a page listing the given files under term 16. A name of None produces a record with a null path."""
    records = [
        {"Id": record_id, "FilePath": name and f"{FILES_URL}16/{name}"}
        for record_id, name in enumerate(names)
    ]
    return page(records, next_token, source)


def make_feed_response(
    response_id, body, token=None, *, range_id=1, source="bills", minutes=None
):
    return (
        response_id,
        range_id,
        source,
        token,
        at(response_id if minutes is None else minutes),
        body,
    )


def make_file_response(
    fetch_id, name, content, status=200, *, source="bills", minutes=None
):
    return (
        fetch_id,
        source,
        f"{FILES_URL}16/{name}",
        at(fetch_id if minutes is None else minutes),
        status,
        content,
    )


def paragraph(text):
    return f"<w:p><w:r><w:t>{text}</w:t></w:r></w:p>"


def make_zip_package(name, content):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, content)
    return buffer.getvalue()


def docx(body):
    return make_zip_package(
        "word/document.xml",
        '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main" '
        'xmlns:mc="http://schemas.openxmlformats.org/markup-compatibility/2006">'
        f"<w:body>{body}</w:body></w:document>",
    )
