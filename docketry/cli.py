"""Command-line interface: ``python -m docketry <command>``."""

import argparse
import inspect
import shlex
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, shiftleft, substring_index

from docketry.jobs.backfill import backfill_from_originals
from docketry.jobs.build import build_from_service
from docketry.jobs.compaction import compact_corpus
from docketry.jobs.crawl import PAGES_PER_BATCH
from docketry.jobs.documents import export_and_verify_originals, export_and_verify_texts
from docketry.jobs.field_log import export_field_log
from docketry.jobs.ingest import decode_stored
from docketry.jobs.ledgers import QUARANTINE_CSV, export_log, export_quarantine
from docketry.jobs.refresh import refresh_texts
from docketry.jobs.reports import report_archive_folder, report_backlog, report_volume
from docketry.jobs.tabulation import tabulate_feeds
from docketry.operators.extraction import DEFAULT_DECODERS, WORD_DECODERS
from docketry.operators.manifest import with_stop_links
from docketry.plans import (
    audits,
    corpus,
    documents,
    estimates,
    feeds,
    ledgers,
    listings,
    streams,
    texts,
)
from docketry.runtime import build_session
from docketry.settings import DEFAULT_RULES, Rules
from docketry.sources.corpus import Corpus
from docketry.sources.decoders import CommandDecoder, Decoder, LegacyDecoder
from docketry.sources.ledger_csv import read_csv_ledger
from docketry.sources.live import Client, HttpTransport
from docketry.sources.loose_files import export_pages, read_text_folders
from docketry.sources.odata import register_odata
from docketry.sources.store import publish_table
from docketry.sources.tables import SCHEMAS

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        corpus,
        feeds,
        listings,
        documents,
        texts,
        ledgers,
        audits,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(
        args.service_url, args.path_prefix, args.term_bound, tuple(args.word_extensions)
    )


def _create_feeds_df(
    spark: SparkSession,
    document_feeds: Sequence[str],
    metadata_feeds: Sequence[str] = (),
) -> DataFrame:
    rows = [(name, "document") for name in document_feeds] + [
        (name, "metadata") for name in metadata_feeds
    ]
    return spark.createDataFrame(rows, SCHEMAS["feeds"])


def _build_legacy_decoder(command: str) -> LegacyDecoder:
    return LegacyDecoder(CommandDecoder(tuple(shlex.split(command))))


def run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query on a directory of Parquet tables or on a corpus."""
    query = QUERIES[args.name]
    available_kwargs = {
        "out_dir": args.out_dir and f"{args.out_dir}/tables",
        "rules": _build_rules(args),
    }
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        args.data_dir,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in query_params
        },
    )
    return publish_table(result, f"{args.out_dir}/result") if args.out_dir else result


def _build_client(args: argparse.Namespace) -> Client:
    return Client(
        HttpTransport(),
        args.timeout,
        args.max_attempts,
        args.backoff,
        args.max_concurrent,
        args.max_rate,
    )


def _build_decoders(args: argparse.Namespace) -> dict[str, Decoder]:
    builtin_decoders = WORD_DECODERS if args.read_doc else DEFAULT_DECODERS
    return dict(builtin_decoders) | (
        {"doc": _build_legacy_decoder(args.doc_converter)} if args.doc_converter else {}
    )


def _load_ranges(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Return each feed's planned ranges, defaulting to one range. ``range_id`` depends only on the feed and slice."""
    cursors = dict(args.resume)
    rows = [(name, 0, cursors.get(name)) for name in args.feeds + args.metadata_feeds]
    ranges = spark.createDataFrame(
        rows, "source string, slice_no int, resume_link string"
    )
    if args.ranges:
        planned_ranges = (
            spark.read.parquet(args.ranges)
            .select(*ranges.columns)
            .filter(~col("source").isin(*cursors))
        )
        ranges = planned_ranges.union(
            ranges.join(planned_ranges, "source", "left_anti")
        )
    return with_stop_links(ranges).withColumn(
        "range_id", shiftleft(crc32("source"), 31) + col("slice_no")
    )


def run_crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a crawl of the live feeds, download and extract their documents, and write reports."""
    initial_state = {}
    if args.earlier_texts:
        initial_state["text_files"] = read_text_folders(spark, args.earlier_texts)
    if args.earlier_quarantine:
        initial_state["quarantine"] = read_csv_ledger(
            spark, args.earlier_quarantine, QUARANTINE_CSV
        )
    Corpus(spark, f"{args.out_dir}/corpus", initial_state).adopt()
    return build_from_service(
        _create_feeds_df(spark, args.feeds, args.metadata_feeds),
        _load_ranges(spark, args),
        _build_client(args),
        args.out_dir,
        rules=_build_rules(args),
        decoders=_build_decoders(args),
        pages_per_leg=args.pages_per_leg,
    )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Re-download corpus documents whose record changed after their text was extracted."""
    stored_corpus = Corpus(spark, args.corpus_dir)
    client = _build_client(args)
    manifest = stored_corpus.current("manifest")
    outcomes = refresh_texts(
        stored_corpus,
        manifest,
        client.download,
        _build_rules(args),
        _build_decoders(args),
        client.downloads_per_leg,
    )
    return outcomes.groupBy("source", "outcome").count()


def run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a corpus's loads into one sorted snapshot per table, dropping superseded rows."""
    return compact_corpus(spark, args.corpus_dir).orderBy("table_name", "source")


def run_tabulate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read live feeds with unknown schemas and write each as a table with one typed column per field."""
    register_odata(spark, _build_client(args), _build_rules(args))
    responses = spark.read.format("odata").option("feeds", ",".join(args.feeds)).load()
    return tabulate_feeds(
        publish_table(responses, f"{args.out_dir}/responses"), args.out_dir
    ).orderBy("source", "column_name")


def run_backlog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report on corpus documents that are extracted, quarantined, awaiting a decoder or due for a retry."""
    return report_backlog(
        spark, args.corpus_dir, args.out_dir, _build_rules(args)
    ).orderBy("source", "term")


def run_decode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract text from a corpus's stored .doc files using a command that converts standard input to UTF-8 text."""
    entries = decode_stored(
        Corpus(spark, args.corpus_dir),
        {"doc": _build_legacy_decoder(args.doc_converter)},
    )
    return entries.groupBy("source", "status").count()


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill missing texts from a corpus's originals using the built-in .doc and .docx decoders."""
    return (
        backfill_from_originals(Corpus(spark, args.corpus_dir))
        .groupBy("source", "status")
        .count()
    )


def run_formats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the records in a directory of JSON pages by term and format, writing one CSV per feed."""
    summary = report_archive_folder(
        args.pages_dir,
        _create_feeds_df(spark, args.feeds),
        args.out_dir,
        _build_rules(args),
    )
    return summary.orderBy("source", "row_index")


def run_volume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report file counts, sizes and word counts for directories of text files."""
    return report_volume(
        read_text_folders(spark, args.texts_dir),
        _create_feeds_df(spark, args.feeds),
        args.out_dir,
    )


def run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a corpus's pages, originals and texts as individual files, and its logs and quarantine as CSV."""
    stored_corpus = Corpus(spark, args.corpus_dir)
    for name in ("download_log", "error_log"):
        export_log(stored_corpus.read(name), f"{args.out_dir}/{name}")
    export_field_log(stored_corpus, f"{args.out_dir}/download_log_fields")
    export_quarantine(stored_corpus.read("quarantine"), f"{args.out_dir}/quarantine")
    export_pages(stored_corpus.current("pages"), f"{args.out_dir}/pages")
    files = export_and_verify_originals(
        stored_corpus.current("originals"), args.out_dir
    )
    files = files.union(
        export_and_verify_texts(stored_corpus.current("text_files"), args.out_dir)
    )
    return files.groupBy(substring_index("path", "/", 1).alias("folder")).count()


def _build_parser() -> argparse.ArgumentParser:
    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--service-url",
        default=DEFAULT_RULES.service_url,
        help="the feed service, ending in a slash",
    )
    rules_parser.add_argument(
        "--path-prefix",
        default=DEFAULT_RULES.path_prefix,
        help="what precedes the term in a path",
    )
    rules_parser.add_argument(
        "--term-bound",
        type=int,
        default=DEFAULT_RULES.term_bound,
        help="terms are below this",
    )
    rules_parser.add_argument(
        "--word-extensions",
        nargs="+",
        default=DEFAULT_RULES.word_extensions,
        metavar="EXTENSION",
    )
    feeds_parser = argparse.ArgumentParser(add_help=False)
    feeds_parser.add_argument(
        "--feeds",
        nargs="+",
        required=True,
        metavar="FEED",
        help="the feeds that list documents",
    )
    live_parser = argparse.ArgumentParser(add_help=False)
    live_parser.add_argument(
        "--timeout",
        type=float,
        default=Client.timeout,
        help="seconds to wait for an answer",
    )
    live_parser.add_argument(
        "--max-attempts", type=int, default=Client.max_attempts, help="requests per URL"
    )
    live_parser.add_argument(
        "--backoff",
        type=float,
        default=Client.backoff,
        help="seconds before the first retry",
    )
    live_parser.add_argument(
        "--max-concurrent",
        type=int,
        default=Client.max_concurrent,
        help="requests in flight",
    )
    live_parser.add_argument(
        "--max-rate", type=float, help="requests a second to one host"
    )
    live_parser.add_argument(
        "--read-doc",
        action="store_true",
        help="open .doc files with the built-in reader",
    )
    live_parser.add_argument(
        "--doc-converter",
        metavar="COMMAND",
        help="turns a .doc on standard input into UTF-8 text",
    )

    parser = argparse.ArgumentParser(
        prog="docketry", description="Build and measure a document corpus with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        positional_args: Sequence[str],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    subparsers.add_parser("list", help="List the queries and what they do.")
    query_parser = add_command("query", run_query, [], rules_parser)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "out_dir",
        nargs="?",
        help="where to write the whole result and the query's tables",
    )

    crawl_parser = add_command(
        "crawl", run_crawl, ["out_dir"], feeds_parser, live_parser, rules_parser
    )
    crawl_parser.add_argument(
        "--metadata-feeds",
        nargs="+",
        default=[],
        metavar="FEED",
        help="feeds that are only archived",
    )
    crawl_parser.add_argument(
        "--resume",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "LINK"),
        help="start cursor",
    )
    crawl_parser.add_argument(
        "--ranges",
        metavar="PARQUET",
        help="one result of plan_cursor_ranges, to crawl side by side",
    )
    crawl_parser.add_argument(
        "--pages-per-leg",
        type=int,
        default=PAGES_PER_BATCH,
        help="pages of a range between two saves",
    )
    crawl_parser.add_argument(
        "--earlier-texts",
        metavar="DIR",
        help="folders of texts to take into the corpus, once",
    )
    crawl_parser.add_argument(
        "--earlier-quarantine",
        metavar="CSV",
        help="corrupt names to take into the corpus, once",
    )

    add_command("refresh", run_refresh, ["corpus_dir"], live_parser, rules_parser)
    add_command("compact", run_compact, ["corpus_dir"])
    add_command(
        "tabulate", run_tabulate, ["out_dir"], feeds_parser, live_parser, rules_parser
    )
    add_command("backlog", run_backlog, ["corpus_dir", "out_dir"], rules_parser)
    add_command("decode", run_decode, ["corpus_dir", "doc_converter"])
    add_command("backfill", run_backfill, ["corpus_dir"])
    add_command(
        "formats", run_formats, ["pages_dir", "out_dir"], feeds_parser, rules_parser
    )
    add_command("volume", run_volume, ["texts_dir", "out_dir"], feeds_parser)
    add_command("export", run_export, ["corpus_dir", "out_dir"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<27}{query.__doc__}")
    else:
        args.run(build_session(), args).show(truncate=60)
