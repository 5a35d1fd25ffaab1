"""The tables that make up a corpus."""

from collections.abc import Mapping
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from docketry.functions import paths
from docketry.operators.keyed import latest_per_key, lookup_join
from docketry.operators.listings import (
    MANIFEST_STORE_SCHEMA,
    get_crawled_copies,
    get_manifest_changes,
    page_id,
)
from docketry.operators.manifest import PAGE_KEY
from docketry.operators.volume import with_file_stats
from docketry.runtime import run_concurrently, materialize, new_work_dir
from docketry.sources.key_index import KeyIndex
from docketry.sources.page_archive import ARCHIVE_SCHEMA, PageArchive, get_current_pages
from docketry.sources.store import LOAD, Table, CheckpointedTable
from docketry.sources.tables import SCHEMAS, create_empty_df

INHERITED_LOAD = -1

CORPUS_SCHEMAS = {
    "feeds": SCHEMAS["feeds"],
    "pages": ARCHIVE_SCHEMA,
    "manifest": MANIFEST_STORE_SCHEMA,
    "originals": (
        "source string, doc_name string, file_path string, fetched_at timestamp, http_status int, error string, "
        "content binary"
    ),
    "text_files": f"{SCHEMAS['text_files']}, n_bytes bigint, sha256 string, n_words bigint, readable boolean",
    "download_log": (
        f"{SCHEMAS['download_log']}, doc_name string, response_id bigint, pos int, n_words bigint, record string"
    ),
    "error_log": SCHEMAS["error_log"],
    "quarantine": SCHEMAS["quarantine"],
    "outcomes": "response_id bigint, pos int, source string, doc_name string, outcome string, n_words bigint",
    "page_report": "response_id bigint, source string, n_records bigint, outcomes map<string, bigint>",
}
_SOURCE_PARTITIONED_TABLES = ("manifest", "text_files", "download_log")
_HISTORY_TABLES = ("text_files", "quarantine", "download_log")
# Inherited tables may be imported at different times, so the index tracks each one as a separate load.
_INHERITED_TABLE_LOADS = {"text_files": -1, "quarantine": -2}


class IngestHistory(NamedTuple):
    """Projections of the three tables that determine whether to attempt a document. Each row includes ``load``.

    Attributes:
        text_files: ``source`` and ``file_name``, plus ``sha256`` for documents that are never skipped.
        quarantine: ``doc_name``.
        attempts: ``source``, ``doc_name`` and ``status`` from the download log, excluding inherited entries.
    """

    text_files: DataFrame
    quarantine: DataFrame
    attempts: DataFrame


class Corpus:
    """A folder of pages, manifest, originals, text files and ledgers. Each ingest appends one load.

    A load is committed by writing its ``page_report`` last, so an ingest that fails partway is
    invisible to readers. ``inherited`` holds external tables from earlier runs. They are treated as
    the oldest load and read in place unless imported with :meth:`adopt`.

    A load never scans the tables of earlier loads. Instead, it looks up its pages and documents in
    the bucketed indexes under ``index``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inherited: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.inherited = dict(inherited or {})
        self.pages = PageArchive(spark, path)
        self.originals = CheckpointedTable(
            spark, f"{path}/originals", CORPUS_SCHEMAS["originals"], per_source=True
        )
        self.tables: dict[str, Table] = {
            "pages": self.pages,
            "originals": self.originals,
        }
        for name in CORPUS_SCHEMAS.keys() - self.tables.keys():
            self.tables[name] = Table(
                spark,
                f"{path}/{name}",
                CORPUS_SCHEMAS[name],
                per_source=name in _SOURCE_PARTITIONED_TABLES,
            )
        self._documents = KeyIndex(
            spark, f"{path}/index/documents", ["doc_name"], self._document_entries
        )
        self._listings = KeyIndex(
            spark,
            f"{path}/index/manifest",
            PAGE_KEY,
            lambda loads: get_crawled_copies(self.tables["manifest"].read(loads)),
        )

    def adopt(self) -> None:
        """Run a one-time import of the inherited tables so the corpus folder is self-contained."""

        def import_table(name: str, df: DataFrame) -> None:
            df = with_file_stats(df) if name == "text_files" else df
            table = self.tables[name]
            table.append(
                df.unionByName(create_empty_df(self.spark, table.schema), True),
                INHERITED_LOAD,
            )

        run_concurrently(
            self.spark,
            *[partial(import_table, name, df) for name, df in self.inherited.items()],
        )

    def finished_loads(self) -> list[int]:
        """Return the committed load numbers."""
        return self.tables["page_report"].loads()

    def hidden_loads(self, name: str) -> set[int]:
        """Return the uncommitted loads of a table that readers must ignore.

        Originals from a failed load become visible once a later load commits, because that load reuses them.
        """
        visible = {INHERITED_LOAD, *self.finished_loads()}
        hidden = set(self.tables[name].loads()) - visible
        return (
            {load for load in hidden if load > max(visible)}
            if name == "originals"
            else hidden
        )

    def begin_load(self) -> int:
        """Reserve a load number not used by any previous ingest, committed or not."""
        load = (
            max(
                (load for table in self.tables.values() for load in table.loads()),
                default=-1,
            )
            + 1
        )
        self.originals.begin(load)
        return load

    def finish_load(self, load: int, page_report: DataFrame | None = None) -> None:
        """Commit ``load``, making all of its writes visible."""
        table = self.tables["page_report"]
        table.append(
            (
                create_empty_df(self.spark, table.schema)
                if page_report is None
                else page_report
            ),
            load,
        )

    def add_pages(self, pages: DataFrame, responses: DataFrame, load: int) -> None:
        """Archive the valid, summarised ``pages`` that are newer than their stored versions."""
        self.pages.merge(pages, responses, load, earlier=self.finished_loads())

    def add_listings(self, pages: DataFrame, load: int) -> None:
        """Append manifest records for the valid, parsed ``pages`` that are newer than their stored versions."""
        existing_pages = self._listings.find(
            pages.select("source", page_id()), self.finished_loads()
        )
        self.tables["manifest"].append(
            get_manifest_changes(existing_pages, pages), load
        )

    def history(self, doc_names: DataFrame) -> IngestHistory:
        """Look up each ``doc_name`` in inherited tables and committed loads. May also return other documents."""
        normalized_name = paths.doc_name_from_text_file(
            paths.text_file_name("doc_name")
        )
        lookup_keys = doc_names.select(
            explode(array("doc_name", normalized_name)).alias("doc_name")
        )
        imported_loads = [
            load
            for name, load in _INHERITED_TABLE_LOADS.items()
            if self.tables[name].has_load(INHERITED_LOAD)
        ]
        external_loads = [
            load
            for name, load in _INHERITED_TABLE_LOADS.items()
            if name in self.inherited and load not in imported_loads
        ]
        if loads := imported_loads + self.finished_loads():
            lookups = partial(self._documents.find, lookup_keys, loads), partial(
                self._outside.find, lookup_keys, external_loads
            )
            entries = materialize(
                DataFrame.unionByName(*run_concurrently(self.spark, *lookups)),
                "history",
            )
        else:
            # Indexing requires a full scan of the inherited names, so it only pays off from the second load on.
            entries = self._document_entries(external_loads)
        return IngestHistory(
            *(entries.filter(col("table_name") == name) for name in _HISTORY_TABLES)
        )

    @cached_property
    def _outside(self) -> KeyIndex:
        """Index of the inherited tables that have not been imported. Rebuilt each run, as they may change."""
        path = new_work_dir(self.spark, "inherited", lasting=True)
        return KeyIndex(self.spark, path, ["doc_name"], self._document_entries)

    def _document_entries(self, loads: list[int]) -> DataFrame:
        def read_table(name: str) -> DataFrame:
            df = self.tables[name].read(
                [load for load in loads if load > INHERITED_LOAD]
            )
            if _INHERITED_TABLE_LOADS.get(name) in loads:
                df = df.unionByName(
                    self._with_inherited(
                        name, self.tables[name].read([INHERITED_LOAD])
                    ),
                    True,
                )
            return df.withColumn("table_name", lit(name))

        text_files, quarantine, download_log = map(read_table, _HISTORY_TABLES)
        digest = when(paths.has_txt_in_doc_name("file_name"), col("sha256")).alias(
            "sha256"
        )
        doc_name = paths.doc_name_from_text_file("file_name").alias("doc_name")
        return (
            text_files.select(
                "table_name", LOAD, doc_name, "source", "file_name", digest
            )
            .unionByName(
                quarantine.select("table_name", LOAD, "doc_name").distinct(), True
            )
            .unionByName(
                download_log.select("table_name", LOAD, "doc_name", "source", "status"),
                True,
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's inherited and committed rows, including the ``load`` column."""
        df = self.tables[name].read()
        if hidden := self.hidden_loads(name):
            df = df.filter(~col(LOAD).isin(*hidden))
        return self._with_inherited(name, df)

    def _with_inherited(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.inherited or self.tables[name].has_load(INHERITED_LOAD):
            return df
        return df.unionByName(
            self.inherited[name].withColumn(LOAD, lit(INHERITED_LOAD)),
            allowMissingColumns=True,
        )

    def current(self, name: str) -> DataFrame:
        """Return a table's current snapshot, excluding superseded feeds, pages, listings and files."""
        df = standing(name, self.read(name)).drop(LOAD)
        return df.dropna(subset="pos").drop("response_id") if name == "manifest" else df


def standing(name: str, df: DataFrame) -> DataFrame:
    """Drop the rows of a corpus table that later loads superseded. Ledgers are returned unchanged."""
    if name == "pages":
        return get_current_pages(df)
    if name == "manifest":
        latest_loads = df.groupBy(*PAGE_KEY).agg(F.max(LOAD).alias("newest"))
        return (
            lookup_join(df, latest_loads, PAGE_KEY)
            .filter(col(LOAD) >= col("newest"))
            .drop("newest")
        )
    if name == "feeds":
        return latest_per_key(df, ["source"], [LOAD])
    if name == "text_files":
        return _drop_superseded_files(df, ["source", "file_name"])
    if name == "originals":
        return _drop_superseded_files(
            df.filter(col("http_status") == 200), ["source", "doc_name"]
        )
    return df


def _drop_superseded_files(files: DataFrame, keys: list[str]) -> DataFrame:
    """Drop file versions superseded by a later load.

    These are rare, so materializing their keys lets Spark filter them out without shuffling file contents.
    """
    versions = files.select(*keys, LOAD)
    superseded = versions.join(
        versions.groupBy(*keys).agg(F.max(LOAD).alias(LOAD)), [*keys, LOAD], "left_anti"
    )
    return files.join(
        materialize(superseded, "replaced"), [*keys, LOAD], "left_anti"
    ).select(*files.columns)


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest metadata row (names or statistics) for each text file in a corpus."""
    return latest_per_key(files, ["source", "file_name"], [LOAD]).drop(LOAD)
