"""Build the corpus incrementally: archive pages, download unprocessed documents, extract text and update the ledgers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    current_timestamp,
    explode,
    format_string,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from docketry.functions import paths
from docketry.jobs.attempts import (
    download,
    extract_texts,
    get_latest_attempts,
    get_successful_texts,
    record,
)
from docketry.operators.downloads import Fetcher, as_downloads, summarize_attempts
from docketry.operators.extraction import DEFAULT_DECODERS
from docketry.operators.keyed import earliest, latest_per_key
from docketry.operators.listings import with_listings
from docketry.operators.manifest import DOCUMENT_KEY
from docketry.operators.pages import filter_by_feed_type, summarize_responses
from docketry.operators.records import FILE_PATH, KIND, RECORD_ID, explode_typed_records
from docketry.operators.triage import triage_records
from docketry.runtime import run_concurrently, materialize, scratch
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.corpus import Corpus, IngestHistory, get_latest_files
from docketry.sources.decoders import Decoder
from docketry.sources.store import LOAD

POSITION_COLUMNS = ["response_id", "pos"]


@dataclass(frozen=True)
class Ingest:
    """Ingests document feed responses into a corpus.

    Attributes:
        corpus: The target corpus, which also provides the skip lists.
        feeds: The configured feeds. Responses from other sources are only added to the manifest.
        fetch: Fetches documents from the live file server or from recorded responses.
        rules: The publisher's conventions.
        decoders: The decoder for each file extension. Other Word files are stored for later extraction.
        downloads_per_leg: Approximate number of downloads per write batch. Defaults to one batch per load.
        precedence: The response columns to order by when choosing a document's first listing.
    """

    corpus: Corpus
    feeds: DataFrame
    fetch: Fetcher
    rules: Rules = DEFAULT_RULES
    decoders: Mapping[str, Decoder] = field(default_factory=lambda: DEFAULT_DECODERS)
    downloads_per_leg: int | None = None
    precedence: tuple[str, ...] = ("response_id",)

    def run(self, responses: DataFrame) -> DataFrame:
        """Ingest ``responses`` as a new load and return the outcome of each record."""
        load = self.corpus.begin_load()
        self.apply(responses, load, first_load=load)
        return self.corpus.tables["outcomes"].read([load]).drop(LOAD)

    def apply(self, responses: DataFrame, load: int, first_load: int) -> None:
        """Write one load of the run that started at ``first_load``, or resume it if it was interrupted.

        A run uses the skip lists as of its start and attempts each document once, so the result does not
        depend on how it is split into loads. Each page and record is parsed once. Downloads are persisted
        before they are read, so executor loss, replays and reruns never refetch them. The load's
        temporary tables, which duplicate its pages and texts, are dropped when it ends.
        """
        if load not in self.corpus.finished_loads():
            with scratch(self.corpus.spark):
                self._write_load(responses, load, first_load)

    def _write_load(self, responses: DataFrame, load: int, first_load: int) -> None:
        corpus = self.corpus
        parsed = materialize(with_listings(summarize_responses(responses)), "pages")
        feed_pages = filter_by_feed_type(parsed, self.feeds)

        def archive_pages() -> None:
            corpus.add_pages(feed_pages.filter("valid"), responses, load)
            corpus.add_listings(parsed.filter("valid"), load)
            corpus.tables["feeds"].append(self.feeds, first_load)

        report, _ = run_concurrently(
            corpus.spark,
            partial(self._try_documents, feed_pages, load, first_load),
            archive_pages,
        )
        corpus.finish_load(load, report)

    def _try_documents(
        self, parsed: DataFrame, load: int, first_load: int
    ) -> DataFrame:
        """Write the originals, texts, ledgers and outcomes of a load, and return its page report."""
        listings = explode_typed_records(
            parsed.filter("valid"),
            (RECORD_ID, KIND, FILE_PATH),
            *self.precedence,
            keep_empty=True
        )
        file_paths = parsed.select(explode("typed.file_path").alias("file_path"))
        history = self.corpus.history(
            file_paths.select(paths.doc_name("file_path").alias("doc_name"))
        )
        records = self._triage(listings, history, first_load)
        to_fetch = records.filter(col("decision") == "fetch").drop("decision")
        first_listings = earliest(to_fetch, DOCUMENT_KEY, [*self.precedence, "pos"])
        first_listings = materialize(
            first_listings.join(
                _get_known_outcomes(history, first_load), DOCUMENT_KEY, "left"
            ),
            "queue",
        )
        queue = first_listings.filter(col("settled").isNull())
        attempts = extract_texts(
            download(self.corpus, queue, self.fetch, load, self.downloads_per_leg),
            self.decoders,
        )

        results = first_listings.join(
            attempts.select(*DOCUMENT_KEY, "status", "n_words", "error", "fetched_at"),
            DOCUMENT_KEY,
            "left",
        )
        entries = results.dropna(subset="status").withColumn(
            "logged_at", coalesce("fetched_at", "received_at")
        )
        texts = _filter_changed_files(history, get_successful_texts(attempts))
        outcomes, _ = run_concurrently(
            self.corpus.spark,
            partial(
                self.corpus.tables["outcomes"].append,
                _join_outcomes(records, results),
                load,
            ),
            partial(
                record,
                self.corpus,
                texts,
                entries,
                load,
                _listing_errors(parsed, records),
                history.quarantine,
            ),
        )
        return _build_page_report(records, outcomes)

    def _triage(
        self, listings: DataFrame, history: IngestHistory, first_load: int
    ) -> DataFrame:
        """Add a ``decision`` to each record. Each empty page yields one row with null ``pos`` and ``decision``."""
        skip_lists = [
            df.filter(col(LOAD) < first_load)
            for df in (history.text_files, history.quarantine)
        ]
        may_be_logged = col("decision").isin("fetch", "no_path")
        column_overrides = {
            "record": when(may_be_logged, col("record")),
            "decision": when(col("pos").isNotNull(), col("decision")),
        }
        return materialize(
            triage_records(listings, *skip_lists, self.rules).withColumns(
                column_overrides
            ),
            "records",
        )


def ingest(
    responses: DataFrame,
    feeds: DataFrame,
    out_dir: str,
    fetch: Fetcher,
    state: Mapping[str, DataFrame] | None = None,
    rules: Rules = DEFAULT_RULES,
    decoders: Mapping[str, Decoder] = DEFAULT_DECODERS,
) -> DataFrame:
    """Ingest ``responses`` into the corpus at ``out_dir``, starting from the ``state`` of previous runs, if any."""
    return Ingest(
        Corpus(responses.sparkSession, out_dir, state), feeds, fetch, rules, decoders
    ).run(responses)


def decode_stored(corpus: Corpus, decoders: Mapping[str, Decoder]) -> DataFrame:
    """Retry extraction with ``decoders`` for stored originals that previously had no decoder, as a new load.

    Nothing is downloaded. Returns the new download log entries.
    """
    load = corpus.begin_load()
    undecoded = get_latest_attempts(
        corpus, "status", "record_id", "kind", *POSITION_COLUMNS, "record"
    ).filter("status = 'no_decoder'")
    with scratch(corpus.spark):
        originals = corpus.current("originals").join(
            undecoded.drop("status", LOAD), DOCUMENT_KEY
        )
        attempts = extract_texts(
            originals.withColumn("logged_at", current_timestamp()), decoders
        )
        entries = attempts.filter(col("status") != "no_decoder")
        record(
            corpus,
            get_successful_texts(attempts),
            entries,
            load,
            quarantine=corpus.read("quarantine"),
        )
    corpus.finish_load(load)
    return corpus.tables["download_log"].read([load]).drop(LOAD)


def archive_responses(corpus: Corpus, responses: DataFrame) -> None:
    """Merge valid ``responses`` from any source into the corpus's pages as a new load, without fetching documents."""
    load = corpus.begin_load()
    corpus.add_pages(summarize_responses(responses).filter("valid"), responses, load)
    corpus.finish_load(load)


def store_downloads(corpus: Corpus, file_responses: DataFrame) -> None:
    """Append each document's latest successful download to the originals as a new load, without extracting text."""
    load = corpus.begin_load()
    fetch_ids = materialize(
        summarize_attempts(file_responses).selectExpr("stored_fetch_id AS fetch_id"),
        "chosen",
    )
    latest_downloads = as_downloads(file_responses).join(
        fetch_ids, "fetch_id", "left_semi"
    )
    corpus.originals.append_leg(
        latest_downloads.withColumn("content", coalesce("content", lit(b""))), load
    )
    corpus.finish_load(load)


def _get_known_outcomes(history: IngestHistory, first_load: int) -> DataFrame:
    """Return outcomes for documents that need no download: attempted in this run, or stored without a decoder."""
    latest_attempts = latest_per_key(
        history.attempts.select(*DOCUMENT_KEY, LOAD, "status"), DOCUMENT_KEY, [LOAD]
    )
    outcome = when(col(LOAD) >= first_load, "repeat").when(
        col("status") == "no_decoder", "no_decoder"
    )
    return latest_attempts.select(*DOCUMENT_KEY, outcome.alias("settled"))


def _filter_changed_files(history: IngestHistory, files: DataFrame) -> DataFrame:
    """Drop texts already stored with the same checksum. Only documents that are never skipped get reprocessed."""
    is_never_skipped = paths.has_txt_in_doc_name("file_name")
    join_keys = ["source", "file_name", "sha256"]
    stored = get_latest_files(
        history.text_files.filter(is_never_skipped).select(*join_keys, LOAD)
    )
    return files.filter(~is_never_skipped).unionByName(
        files.filter(is_never_skipped).join(stored, join_keys, "left_anti")
    )


def _join_outcomes(records: DataFrame, results: DataFrame) -> DataFrame:
    first_listings = results.select(
        *POSITION_COLUMNS, coalesce("status", "settled").alias("result"), "n_words"
    )
    fetch_outcome = coalesce("result", lit("repeat"))
    outcome = when(col("decision") == "fetch", fetch_outcome).otherwise(col("decision"))
    return (
        records.filter(col("pos").isNotNull())
        .join(first_listings, POSITION_COLUMNS, "left")
        .withColumn("outcome", outcome)
    )


def _listing_errors(parsed: DataFrame, records: DataFrame) -> DataFrame:
    invalid_page_errors = parsed.filter(~col("valid")).select(
        "source",
        "body",
        format_string("InvalidResponse: %s in response %d", "verdict", "response_id"),
        "received_at",
    )
    missing_path_errors = records.filter(col("decision") == "no_path").select(
        "source",
        "record",
        lit("MissingPath: the record has no FilePath"),
        "received_at",
    )
    return missing_path_errors.union(invalid_page_errors)


def _build_page_report(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    page_key = ["response_id", "source"]
    outcome_counts = map_from_entries(
        sort_array(collect_list(struct("outcome", "count")))
    )
    non_empty_pages = (
        outcomes.groupBy(*page_key, "outcome")
        .count()
        .groupBy(*page_key)
        .agg(F.sum("count"), outcome_counts)
    )
    empty_pages = records.filter(col("pos").isNull()).select(
        *page_key, lit(0), create_map()
    )
    return non_empty_pages.union(empty_pages).toDF(*page_key, "n_records", "outcomes")
