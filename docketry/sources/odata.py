"""A Spark data source for ad hoc queries on the live feeds, without a corpus.

    register_odata(spark)
    responses = spark.read.format("odata").option("feeds", "bills,plenum").load("https://feed.example.org/svc/")

Rows have the ``feed_responses`` columns plus ``page_no``, ``n_records`` and ``next_token``. The options are:

* ``feeds``: a comma-separated list of feeds to read from the beginning.
* ``ranges``: alternatively, a JSON list of objects with a ``source`` and optional ``start_token`` and ``end_token``.
* ``maxPages``: the maximum number of pages to read per range.
* ``mode``: with ``FAILFAST`` (the default), a page that exhausts its retries fails the scan. With ``PERMISSIVE``
  it only ends its own range, whose last rows then have a null ``n_records``.

Every action and every task retry queries the service again, so materialize the rows before reusing them.
Use ``docketry.jobs.crawl`` for resumable crawls.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.live import Client, fetch_pages
from docketry.sources.tables import RESPONSE_SCHEMA

_MODES = ("FAILFAST", "PERMISSIVE")


def register_odata(
    spark: SparkSession, client: Client | None = None, rules: Rules = DEFAULT_RULES
) -> None:
    """Register the ``odata`` data source, which reads through ``client`` and defaults to the service in ``rules``."""

    class ODataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "odata"

        def schema(self) -> str:
            return (
                f"{RESPONSE_SCHEMA}, page_no bigint, n_records int, next_token string"
            )

        def reader(self, schema: StructType) -> DataSourceReader:
            options = self.options
            feeds = [
                {"source": name.strip()}
                for name in options.get("feeds", "").split(",")
                if name.strip()
            ]
            ranges = feeds + json.loads(options.get("ranges", "[]"))
            mode = options.get("mode", _MODES[0]).upper()
            if not ranges or mode not in _MODES:
                raise ValueError(
                    f"Name the feeds or the ranges to read. The mode is one of {_MODES}."
                )
            reader_rules = replace(
                rules, service_url=options.get("path", rules.service_url)
            )
            n_pages = int(options.get("maxPages", sys.maxsize))
            return _FeedReader(
                client or Client(),
                reader_rules,
                ranges,
                n_pages,
                mode == "FAILFAST",
                schema.names,
            )

    spark.dataSource.register(ODataSource)


@dataclass
class _FeedReader(DataSourceReader):
    client: Client
    rules: Rules
    ranges: list[dict]
    n_pages: int
    fail_fast: bool
    columns: list[str]

    def partitions(self) -> list[InputPartition]:
        """Create one partition per range, up to the concurrency limit, and assign ranges round-robin."""
        n_tasks = min(len(self.ranges), self.client.max_concurrent)
        return [
            InputPartition(range(offset, len(self.ranges), n_tasks))
            for offset in range(n_tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for range_id in partition.value:
            feed_range = self.ranges[range_id]
            cursor = {
                "range_id": range_id,
                "end_token": None,
                "token": feed_range.get("start_token"),
                "n_pages": 0,
            }
            last_row = None
            for last_row in fetch_pages(
                self.client, self.rules, cursor | feed_range, self.n_pages
            ):
                yield tuple(map(last_row.get, self.columns))
            if self.fail_fast and last_row and "n_records" not in last_row:
                raise OSError(
                    f"The feed {last_row['source']} keeps failing at the cursor {last_row['skip_token']}."
                )
