"""Read and write one file per document or page, for users and tools that do not read Parquet.

Files are listed, read and written on the executors. Spark's built-in file sources would list them all
on the driver, and skip files that are empty or whose names start with ``_`` or ``.``.
"""

import errno
import math
import os
import posixpath
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    substring_index,
    url_encode,
    when,
)

from docketry.functions.text import utf8_text
from docketry.functions.values import text_after
from docketry.runtime import materialize
from docketry.sources.batches import map_partitions
from docketry.sources.folder_pages import (
    PAGES_PER_KEY_RANGE,
    ListingEntry,
    KeyRange,
    list_key_range,
    get_lister,
)
from docketry.sources.folders import PartitionedFolder
from docketry.sources.tables import get_schema_ddl

TEXT_FOLDER_SUFFIX = "_extracted_texts"
ORIGINAL_FOLDER_SUFFIX = "_docs"

# Target bytes per read task, and the estimated cost of opening a file, expressed in bytes read.
BYTES_PER_TASK = 128 * 1024 * 1024
FILE_OPEN_COST_BYTES = 32 * 1024

# Each row is either a file or a key range within a folder that has yet to be listed.
_LISTING_SCHEMA = (
    "path string, n_bytes bigint, modified_at timestamp, after string, until string"
)
# Errors that indicate an invalid file name. Other errors may be transient, so they fail the task to trigger a retry.
_INVALID_NAME_ERRNOS = (errno.ENAMETOOLONG, errno.EINVAL, errno.EILSEQ, errno.EISDIR)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``root``, a URI or a mounted path, to a filesystem and a path within it."""
    if urlsplit(root).scheme in ("", "file"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _is_safe_file_name(name: Column) -> Column:
    """Check that ``name`` is a single path component that cannot cause path traversal."""
    return coalesce(~name.isin("", ".", "..") & ~name.rlike(r"[/\x00]"), lit(False))


def write_files(
    rows: DataFrame, root: str, folder: Column, name: Column, content: Column
) -> DataFrame:
    """Write each row to ``<root>/<folder>/<name>`` from the executors, overwriting existing files.

    Returns each file's ``path`` relative to ``root``, its ``n_bytes``, and a ``refusal`` reason if it
    was skipped because its name is unsafe or was rejected by the filesystem.
    """
    destination = PartitionedFolder(rows.sparkSession, root)
    destination.create()
    root_uri = destination.address()

    def write_partition(files: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = resolve_filesystem(root_uri)
        created_dirs = set()
        for file in files:
            target_path = f"{base_path}/{file['path']}"
            data = file.pop("content") or b""
            try:
                if file["refusal"] is None:
                    if (parent := posixpath.dirname(target_path)) not in created_dirs:
                        filesystem.create_dir(parent)
                        created_dirs.add(parent)
                    with filesystem.open_output_stream(
                        target_path, compression=None
                    ) as stream:
                        stream.write(data)
            except OSError as error:
                if error.errno not in _INVALID_NAME_ERRNOS:
                    raise
                file["refusal"] = os.strerror(error.errno)
            yield file | {"n_bytes": len(data)}

    files_df = rows.select(
        concat_ws("/", folder, name).alias("path"),
        when(
            ~(_is_safe_file_name(folder) & _is_safe_file_name(name)),
            "Not the name of one file",
        ).alias("refusal"),
        content.cast("binary").alias("content"),
    )
    return materialize(
        map_partitions(
            files_df, write_partition, "path string, n_bytes bigint, refusal string"
        ),
        "exported",
    )


def write_all_files(
    rows: DataFrame, root: str, folder: Column, name: Column, content: Column
) -> DataFrame:
    """Like :func:`write_files`, but raise ``OSError`` if any file is rejected."""
    exported_df = write_files(rows, root, folder, name, content)
    if rejected_file := exported_df.dropna(subset="refusal").first():
        raise OSError(f"Could not write {rejected_file.path}: {rejected_file.refusal}.")
    return exported_df


def _entries(filesystem: fs.FileSystem, folder: str) -> Iterator[ListingEntry]:
    """Yield a folder's entries on storage without a lister. Local and mounted folders are scanned lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                name, stat = (
                    f"{entry.name}/" if entry.is_dir() else entry.name
                ), entry.stat()
                yield ListingEntry(
                    name, stat.st_size, datetime.fromtimestamp(stat.st_mtime, UTC)
                )
    else:
        for info in filesystem.get_file_info(fs.FileSelector(folder)):
            yield ListingEntry(
                info.base_name if info.is_file else f"{info.base_name}/",
                info.size,
                info.mtime,
            )


def list_files(
    spark: SparkSession,
    root: str,
    folder_suffix: str = "",
    pages_per_span: int = PAGES_PER_KEY_RANGE,
) -> DataFrame:
    """Recursively list the ``path``, ``n_bytes`` and ``modified_at`` of every file under ``root``.

    Each pass lists the folders discovered by the previous pass and, on storage with a lister (see
    ``folder_pages``), any remaining key ranges. Top-level folders are traversed only if their names
    end in ``folder_suffix``.
    """
    root_uri = PartitionedFolder(spark, root).address()
    lister = get_lister(root_uri)

    def list_partition(range_rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = (None, None) if lister else resolve_filesystem(root_uri)
        for row in range_rows:
            folder = row["path"]
            key_range = KeyRange(row["after"], row["until"])
            if lister:
                items = list_key_range(
                    lister, f"{root_uri}/{folder}", key_range, pages_per_span
                )
            else:
                items = _entries(filesystem, f"{base_path}/{folder}".removesuffix("/"))
            for item in items:
                if isinstance(item, KeyRange):
                    yield {"path": folder} | item._asdict()
                elif not item.name.endswith("/"):
                    yield {"path": folder + item.name} | item._asdict()
                elif folder or item.name.endswith(f"{folder_suffix}/"):
                    yield {"path": folder + item.name} | KeyRange()._asdict()

    listing_dfs = []
    pending_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "'' AS after", "string(NULL) AS until"
    )
    while True:
        listing_dfs.append(
            materialize(
                map_partitions(pending_df, list_partition, _LISTING_SCHEMA), "listing"
            )
        )
        pending_df = listing_dfs[-1].dropna(subset="after").select(*pending_df.columns)
        if not (n_pending := pending_df.count()):
            return (
                reduce(DataFrame.union, listing_dfs)
                .filter(col("after").isNull())
                .drop("after", "until")
            )
        pending_df = pending_df.repartition(
            min(n_pending, spark.sparkContext.defaultParallelism)
        )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read each ``path`` under ``root`` into a ``content`` column. The partition count is based on ``n_bytes``."""
    spark = files_df.sparkSession
    root_uri = PartitionedFolder(spark, root).address()

    def read_partition(files: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for file in files:
            with filesystem.open_input_stream(
                f"{base_path}/{file['path']}", compression=None
            ) as stream:
                yield file | {"content": stream.read()}

    total_cost_bytes = (
        files_df.agg(F.sum(col("n_bytes") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    n_tasks = max(
        math.ceil(total_cost_bytes / BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return map_partitions(
        files_df.repartition(n_tasks, "path"),
        read_partition,
        f"{get_schema_ddl(files_df)}, content binary",
    )


def export_texts(text_files: DataFrame, root: str) -> DataFrame:
    """Write each text to ``<source>_extracted_texts/<file_name>``."""
    folder = concat("source", lit(TEXT_FOLDER_SUFFIX))
    return write_files(text_files, root, folder, col("file_name"), col("content"))


def export_originals(originals: DataFrame, root: str) -> DataFrame:
    """Write each downloaded document to ``<source>_docs/<doc_name>``."""
    folder = concat("source", lit(ORIGINAL_FOLDER_SUFFIX))
    return write_files(originals, root, folder, col("doc_name"), col("content"))


def export_pages(pages: DataFrame, root: str) -> DataFrame:
    """Write each body, unchanged, to ``<source>_pages/<range_id>_<page_name>.json``, with both names URL-encoded.

    Fails if any page is rejected, since reports on the folder would otherwise undercount.
    """
    folder = concat(url_encode("source"), lit("_pages"))
    name = format_string("%d_%s.json", "range_id", url_encode("page_name"))
    return write_all_files(pages, root, folder, name, col("body"))


def read_text_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all files in the ``<source>_extracted_texts`` folders under ``root``, using the ``text_files`` schema."""
    folder = substring_index("path", "/", 1)
    files_df = list_files(spark, root, TEXT_FOLDER_SUFFIX).filter(
        col("path").contains("/")
    )
    return read_files(files_df, root).select(
        text_after(col("path"), "/").alias("file_name"),
        left(folder, length(folder) - len(TEXT_FOLDER_SUFFIX)).alias("source"),
        "modified_at",
        "content",
    )


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` into a ``body`` column, with its path as ``page_id``."""
    files_df = read_files(list_files(spark, root), root)
    return files_df.select(
        col("path").alias("page_id"), utf8_text(col("content")).alias("body")
    )
