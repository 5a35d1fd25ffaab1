"""Crawl ranges of feed pages in checkpointed batches so that an interrupted run can resume.

Each batch (stored under ``legs``) advances every open range by the same number of pages. Responses
are persisted, then processed, and only then are the cursors committed. A cursor therefore never passes
a page with unprocessed documents, and stored pages are never refetched. A batch looks up its cursors
in an index of visited pages instead of scanning earlier batches, and drops its temporary tables when it ends.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from docketry.functions.odata import link_token
from docketry.jobs.archive import merge_pages
from docketry.jobs.ingest import Ingest
from docketry.operators.chains import LEG_SCHEMA, Pager
from docketry.operators.keyed import flag_members
from docketry.operators.pages import filter_by_feed_type, token_key
from docketry.runtime import materialize, scratch
from docketry.sources.folders import PartitionedFolder
from docketry.sources.key_index import KeyIndex
from docketry.sources.page_archive import PageArchive
from docketry.sources.store import LOAD, Table

# Pages per range per batch: either a fixed size, or an iterable with one size for each batch to run.
BatchSizes = int | Iterable[int]
PAGES_PER_BATCH = 500
FIRST_COMPACTION = 16
ATTEMPT_OUTCOMES = ("error", "http_error", "no_decoder", "corrupt", "blank", "ok")

_PAGE_KEY = ["range_id", "key"]
_RANGE_COLUMNS = ["range_id", "source", "start_token", "end_token"]
_CURSOR_SCHEMA = (
    "range_id bigint, source string, start_token string, end_token string, "
    "token string, n_pages bigint, n_records bigint, end_state string"
)


class CrawlRun:
    """The state of one crawl: its stored batches (``legs``) and the cursors before each batch and after the last.

    A cursor holds the next ``token`` to request. Its ``end_state`` is null while the range is open, then
    ``complete``, ``loop``, ``stalled`` (a page has only failed responses) or ``missing`` (a page has no response).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.legs = Table(spark, f"{path}/legs", LEG_SCHEMA)
        self._cursors = Table(spark, f"{path}/cursors", _CURSOR_SCHEMA)
        self._index = KeyIndex(
            spark,
            f"{path}/index",
            _PAGE_KEY,
            lambda batch_ids: _page_keys(self.legs.read(batch_ids), LOAD),
        )

    @classmethod
    def open(
        cls, ranges: DataFrame, out_dir: str, *, again: bool = False
    ) -> "CrawlRun":
        """Resume the latest run under ``out_dir``, or create a new one.

        A new run is created if the ranges changed, or if ``again`` is set and the latest run has ended.
        Each range spans ``resume_link`` to ``stop_link``, where those columns are present. In a new run,
        ranges that the previous run left open, stalled or missing resume from their last cursor.
        """
        spark = ranges.sparkSession
        runs = PartitionedFolder(ranges.sparkSession, f"{out_dir}/runs")
        links = [
            col(name) if name in ranges.columns else lit("")
            for name in ("resume_link", "stop_link")
        ]
        requested = ranges.select("range_id", "source", *map(link_token, links)).toDF(
            *_RANGE_COLUMNS
        )
        cursors = requested.withColumn("token", col("start_token"))
        if run_ids := runs.numbers("run"):
            last_run = cls(spark, f"{runs.path}/run={run_ids[-1]}")
            existing = last_run.cursors().select(*_RANGE_COLUMNS)
            same_ranges = (
                requested.exceptAll(existing)
                .union(existing.exceptAll(requested))
                .isEmpty()
            )
            if same_ranges and not (again and last_run.pending().isEmpty()):
                return last_run
            resumable = last_run.cursors().filter(
                col("end_state").isNull() | col("end_state").isin("stalled", "missing")
            )
            resumable = resumable.select(
                struct(*_RANGE_COLUMNS).alias("range"), col("token").alias("reached")
            )
            cursors = cursors.join(
                resumable, struct(*_RANGE_COLUMNS) == col("range"), "left"
            )
            cursors = cursors.withColumn("token", coalesce("reached", "token"))
        zero = lit(0).cast("bigint")
        cursors = cursors.withColumns(
            {"n_pages": zero, "n_records": zero, "end_state": lit(None).cast("string")}
        )
        path = runs.create_once(
            f"run={runs.next_number('run')}",
            lambda staging_dir: cls(spark, staging_dir)._cursors.seed(cursors),
        )
        return cls(spark, path)

    def cursors(self) -> DataFrame:
        """Return the latest cursor for each range."""
        return self._cursors.read(self._cursors.loads()[-1:]).drop(LOAD)

    def pending(self) -> DataFrame:
        """Return the cursors of the ranges that are still open."""
        return self.cursors().filter(col("end_state").isNull())

    def advance(
        self,
        pager: Pager,
        process_batch: Callable[[DataFrame, int], object],
        pages_per_leg: BatchSizes,
    ) -> None:
        """Crawl until no range is open or the batch sizes are exhausted.

        ``process_batch(responses, batch_id)`` may be called more than once for the same batch.
        """
        batch_sizes = (
            repeat(pages_per_leg) if isinstance(pages_per_leg, int) else pages_per_leg
        )
        for batch_id, n_pages in enumerate(batch_sizes, self._cursors.loads()[-1]):
            if n_pages < 1:
                raise ValueError("A leg must have at least one page.")
            if self.pending().isEmpty():
                return
            with scratch(self.legs.spark):
                if not self.legs.has_load(batch_id):
                    self.legs.append(pager(self.pending(), n_pages), batch_id)
                responses = self.legs.read([batch_id]).drop(LOAD)
                visited = self._visited(responses, batch_id)
                responses = (
                    _truncate_at_cycles(responses, visited) if batch_id else responses
                )
                process_batch(responses, batch_id)
                self._cursors.append(
                    self._moved(responses, visited.union(_page_keys(responses))),
                    batch_id + 1,
                )
            # Compact each time the batch count doubles, so a batch is rewritten only twice on average.
            if batch_id >= FIRST_COMPACTION and batch_id.bit_count() == 1:
                self.compact()

    def compact(self) -> None:
        """Merge the processed batches into one sorted snapshot, dropping response bodies that are already archived.

        Only the latest cursors are retained.
        """
        latest_load = self._cursors.loads()[-1]
        is_failed = col("n_records").isNull()
        body = when(is_failed, col("body"))
        self.legs.compact(
            latest_load - 1,
            lambda responses: responses.withColumn("body", body),
            ["range_id", "page_no"],
        )
        self._cursors.compact(
            latest_load,
            lambda cursors: cursors.filter(col(LOAD) == latest_load),
            ["range_id"],
        )

    def _visited(self, responses: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys of this batch's requested and next pages that an earlier batch already fetched."""
        keys = array(token_key(col("skip_token")), token_key(col("next_token")))
        matches = self._index.find(
            responses.select("range_id", explode(keys).alias("key")), range(batch_id)
        )
        matches = matches.filter(col(LOAD) < batch_id).select(*_PAGE_KEY)
        return materialize(matches, "visited") if batch_id else matches

    def _moved(self, responses: DataFrame, visited: DataFrame) -> DataFrame:
        is_valid_page = col("n_records").isNotNull()
        batch_progress = responses.groupBy("range_id").agg(
            count_if(is_valid_page).alias("new_pages"),
            F.sum("n_records").alias("new_records"),
            F.max(when(is_valid_page, struct("page_no", "next_token", "paused"))).alias(
                "last"
            ),
            F.max("page_no").alias("last_asked"),
        )
        has_advanced = col("last").isNotNull()
        next_token = col("last.next_token")
        next_cursors = self.cursors().join(batch_progress, "range_id", "left")
        next_cursors = next_cursors.withColumns(
            {
                "token": when(has_advanced, next_token).otherwise(col("token")),
                "n_pages": col("n_pages") + zeroifnull("new_pages"),
                "n_records": col("n_records") + zeroifnull("new_records"),
            }
        )
        end_state = (
            when(col("end_state").isNotNull(), col("end_state"))
            .when(
                has_advanced
                & (next_token.isNull() | next_token.eqNullSafe(col("end_token"))),
                "complete",
            )
            .when(col("visited"), "loop")
            .when(col("last_asked") == col("n_pages"), "stalled")
            .when(~col("last.paused").eqNullSafe(True), "missing")
        )
        next_cursors = flag_members(
            next_cursors.withColumn("key", token_key(col("token"))), visited, "visited"
        )
        return next_cursors.withColumn("end_state", end_state)


def _page_keys(responses: DataFrame, *extra_columns: str) -> DataFrame:
    pages = responses.filter(col("n_records").isNotNull())
    return pages.select(
        "range_id", token_key(col("skip_token")).alias("key"), *extra_columns
    )


def _truncate_at_cycles(responses: DataFrame, visited: DataFrame) -> DataFrame:
    """Truncate each range at the first page seen in an earlier batch. A pager cannot detect cycles across batches."""
    keyed = responses.select(
        "range_id", token_key(col("skip_token")).alias("key"), "page_no"
    )
    revisited = keyed.join(visited, _PAGE_KEY, "left_semi")
    cycle_starts = materialize(
        revisited.groupBy("range_id").agg(F.min("page_no").alias("loops_at")), "loops"
    )
    is_before_cycle = col("loops_at").isNull() | (col("page_no") < col("loops_at"))
    return (
        responses.join(cycle_starts, "range_id", "left")
        .filter(is_before_cycle)
        .drop("loops_at")
    )


def crawl_documents(
    ranges: DataFrame,
    pager: Pager,
    ingest: Ingest,
    out_dir: str,
    pages_per_leg: BatchSizes = PAGES_PER_BATCH,
    *,
    again: bool = False,
) -> DataFrame:
    """Crawl the document ``ranges`` and ingest each batch of pages, as a single run across restarts.

    A document's first listing is determined by page number, then range, then position.
    Returns the run's page, record, attempt, text and word counts per range, and where each range ended.
    """
    spark, corpus = ranges.sparkSession, ingest.corpus
    run = CrawlRun.open(filter_by_feed_type(ranges, ingest.feeds), out_dir, again=again)
    ingest = replace(ingest, precedence=("page_no", "range_id"))

    def get_or_create_load(batch_id: int) -> int:
        load_markers = PartitionedFolder(spark, f"{run.path}/loads/leg={batch_id}")
        if not load_markers.numbers(LOAD):
            load_markers.create(f"{LOAD}={corpus.begin_load()}")
        return load_markers.numbers(LOAD)[0]

    run.advance(
        pager,
        lambda df, batch_id: ingest.apply(
            df, get_or_create_load(batch_id), get_or_create_load(0)
        ),
        pages_per_leg,
    )

    outcomes = corpus.read("outcomes").filter(
        col(LOAD).isin(*map(get_or_create_load, run.legs.loads()))
    )
    range_stats = outcomes.join(
        run.legs.read().select("response_id", "range_id"), "response_id"
    ).groupBy("range_id")
    range_stats = range_stats.agg(
        count_if(col("outcome").isin(*ATTEMPT_OUTCOMES)).alias("n_attempts"),
        count_if(col("outcome") == "ok").alias("n_texts"),
        F.sum("n_words").alias("n_words"),
    )
    stop_token = when(~col("end_state").eqNullSafe("complete"), col("token")).alias(
        "stop_token"
    )
    count_columns = ["n_pages", "n_records", "n_attempts", "n_texts", "n_words"]
    progress = (
        run.cursors().join(range_stats, "range_id", "left").fillna(0, count_columns)
    )
    return progress.select(
        "range_id", "source", *count_columns, "end_state", stop_token
    )


def crawl_pages(
    ranges: DataFrame,
    pager: Pager,
    out_dir: str,
    pages_per_leg: BatchSizes = PAGES_PER_BATCH,
    *,
    again: bool = False,
) -> DataFrame:
    """Crawl ``ranges``, merge each batch of pages into the archive under ``out_dir`` and return the cursors."""
    run = CrawlRun.open(ranges, out_dir, again=again)
    archive = PageArchive(ranges.sparkSession, out_dir)
    run.advance(pager, lambda df, batch_id: merge_pages(archive, df), pages_per_leg)
    return run.cursors()
