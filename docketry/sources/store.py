"""Output tables: plain partitioned Parquet with one ``load=<n>`` partition per write.

Reports are fully refreshed, with each new load replacing the previous one. A :class:`Table` is loaded
incrementally instead: write cost is proportional to the rows added, and rewriting an existing load
number is a no-op, which makes batch replays idempotent.
"""

import math
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from docketry.operators.keyed import latest_per_key
from docketry.sources.folders import PartitionedFolder, parse_partition_values
from docketry.sources.tables import get_schema_ddl, create_empty_df

LOAD = "load"
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
SNAPSHOT_FILE_BYTES = 256 * 1024 * 1024

# A snapshot stays under _STAGED until the loads it replaces are removed. An empty _MERGED marker folder
# then records each compacted load, and the _OWN_LOAD column holds each row's original load number.
_STAGED = ".staged"
_MERGED = ".merged"
_OWN_LOAD = "own_load"


def replace_load(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Create the next load under ``path`` using ``write``, remove previous loads, and return the new load's path.

    Unlike Spark's overwrite mode, this keeps the old table in place until the new one is fully written.
    """
    folder = PartitionedFolder(spark, path)
    previous_loads = folder.numbers(LOAD)
    load_path = folder.create_once(
        f"{LOAD}={max(previous_loads, default=-1) + 1}", write
    )
    for load in previous_loads:
        folder.retire(f"{LOAD}={load}")
    return load_path


def publish_table(rows: DataFrame, path: str, *, per_source: bool = False) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` as plain Parquet, and read them back."""
    writer = rows.write.partitionBy("source") if per_source else rows.write
    return _read_back(rows, replace_load(rows.sparkSession, path, writer.parquet))


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def get_latest_load_path(spark: SparkSession, path: str) -> str:
    """Return the path of a published table's latest load."""
    return f"{path}/{LOAD}={PartitionedFolder(spark, path).next_number(LOAD) - 1}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table's latest load. Safe even if the previous load has not been removed yet."""
    return spark.read.parquet(get_latest_load_path(spark, path))


def publish_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    empty_value: str = '""',
) -> str:
    """Replace the table at ``path`` with ``rows`` as RFC 4180 CSV with a header, and return the new load's path.

    Nulls are written as empty fields, and empty strings as ``empty_value``.
    """
    writer = rows.write.partitionBy(*partition_by).options(
        emptyValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_FORMAT,
    )
    return replace_load(rows.sparkSession, path, writer.csv)


class Table:
    """An incrementally loaded table. Reads as empty until the first load is written.

    If ``keys`` is set, a row in a later load supersedes earlier rows with the same keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        *,
        per_source: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.per_source = per_source
        self._folder = PartitionedFolder(spark, path)

    @classmethod
    def like(
        cls,
        rows: DataFrame,
        path: str,
        keys: Sequence[str] = (),
        *,
        per_source: bool = False,
    ) -> "Table":
        """Return a table at ``path`` with the same schema as ``rows``."""
        return cls(
            rows.sparkSession, path, get_schema_ddl(rows), keys, per_source=per_source
        )

    def loads(self) -> list[int]:
        """Return the numbers of all written loads, including compacted ones."""
        names = self._folder.children()
        return sorted(
            {
                *parse_partition_values(names, LOAD),
                *parse_partition_values(names, _MERGED),
            }
        )

    def has_load(self, load: int) -> bool:
        """Return whether ``load`` has been written."""
        return self._folder.exists(f"{LOAD}={load}") or self._folder.exists(
            f"{_MERGED}={load}"
        )

    def append(self, rows: DataFrame, load: int | None = None) -> DataFrame:
        """Append ``rows``, projected to the table's columns, as one load (default: the next) and read it back."""
        self._settle()
        load = max(self.loads(), default=-1) + 1 if load is None else load
        if self.has_load(load):
            return self.read([load]).drop(LOAD)
        rows = rows.select(*self._columns())
        return _read_back(
            rows, self._folder.create_once(f"{LOAD}={load}", partial(self._write, rows))
        )

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` as load 0, unless that load already exists."""
        self.append(rows, load=0)

    def read(self, loads: Collection[int] | None = None) -> DataFrame:
        """Read rows with their ``load`` number. If ``loads`` is given, other partitions are pruned before listing."""
        columns = [*self._columns(), LOAD]
        names = self._folder.children() if loads is None or loads else []
        uncompacted, compacted, snapshot = (
            set(parse_partition_values(names, LOAD)),
            set(parse_partition_values(names, _MERGED)),
            None,
        )
        if staged := parse_partition_values(names, _STAGED):
            compacted |= {load for load in uncompacted if load <= staged[0]}
            uncompacted, snapshot = uncompacted - compacted, f"{_STAGED}={staged[0]}"
        elif compacted:
            uncompacted, snapshot = (
                uncompacted - {max(compacted)},
                f"{LOAD}={max(compacted)}",
            )
        if loads is not None:
            uncompacted, compacted = uncompacted.intersection(
                loads
            ), compacted.intersection(loads)
        if uncompacted:
            reader = self.spark.read.schema(f"{self.schema}, {LOAD} bigint").option(
                "basePath", self.path
            )
            rows = reader.parquet(
                *[f"{self.path}/{LOAD}={load}" for load in sorted(uncompacted)]
            ).select(*columns)
        else:
            rows = create_empty_df(self.spark, f"{self.schema}, {LOAD} bigint")
        if not compacted:
            return rows
        snapshot_df = self.spark.read.schema(
            f"{self.schema}, {_OWN_LOAD} bigint"
        ).parquet(f"{self.path}/{snapshot}")
        snapshot_df = snapshot_df.withColumnRenamed(_OWN_LOAD, LOAD).select(*columns)
        return rows.union(
            snapshot_df
            if loads is None
            else snapshot_df.filter(col(LOAD).isin(*compacted))
        )

    def compact(
        self,
        max_load: int,
        filter_rows: Callable[[DataFrame], DataFrame],
        order: Sequence[str],
    ) -> None:
        """Compact all loads up to and including ``max_load`` into one snapshot sorted by ``order``.

        ``filter_rows`` selects the rows to retain. Readers switch atomically once the snapshot is fully
        written. If an interruption then leaves old loads behind, the table's next writer removes them.
        """
        self._settle()
        loads = [load for load in self._folder.numbers(LOAD) if load <= max_load]
        if not loads or loads == self._folder.numbers(_MERGED)[-1:]:
            return
        n_files = math.ceil(
            sum(self._folder.size(f"{LOAD}={load}") for load in loads)
            / SNAPSHOT_FILE_BYTES
        )
        rows = filter_rows(self.read().filter(col(LOAD) <= max_load)).select(
            *self._columns(), col(LOAD).alias(_OWN_LOAD)
        )
        rows = rows.repartitionByRange(max(n_files, 1), *order).sortWithinPartitions(
            *order
        )
        self._folder.create_once(f"{_STAGED}={max_load}", partial(self._write, rows))
        self._settle()

    def discard(self, load: int) -> None:
        """Remove an uncommitted load so that its number can be reused."""
        self._settle()
        self._folder.retire(f"{LOAD}={load}")

    def _settle(self) -> None:
        """Finish any pending compaction: remove the replaced loads and rename the snapshot to the last of them."""
        for max_load in self._folder.numbers(_STAGED):
            self._folder.create(f"{_MERGED}={max_load}")
            for load in self._folder.numbers(LOAD):
                if load <= max_load:
                    self._folder.create(f"{_MERGED}={load}")
                    self._folder.retire(f"{LOAD}={load}")
            self._folder.rename(f"{_STAGED}={max_load}", f"{LOAD}={max_load}")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _write(self, rows: DataFrame, path: str) -> None:
        (rows.write.partitionBy("source") if self.per_source else rows.write).parquet(
            path
        )

    def current(self) -> DataFrame:
        """Return the row from the latest load for each key."""
        return latest_per_key(self.read(), self.keys, [LOAD]).drop(LOAD)

    def append_new(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Append the rows that match no existing row on ``join_keys``, and read them back."""
        return self.append(
            rows.join(
                self.read().select(*join_keys).dropna().distinct(),
                list(join_keys),
                "left_anti",
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        version: Sequence[str],
        load: int | None = None,
        tie_break: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert each key's highest ``version`` if it is new or exceeds the stored one, and read those rows back.

        Only the key and version columns of the stored rows are read. Null versions sort lowest.
        ``tie_break`` breaks ties between incoming rows with the same version.
        """
        stored_df = (
            self.read()
            .groupBy(*self.keys)
            .agg(F.max(struct(*version)).alias("_stored"))
        )
        incoming_df = latest_per_key(rows, self.keys, [*version, *tie_break]).join(
            stored_df, self.keys, "left"
        )
        return self.append(
            incoming_df.filter(
                col("_stored").isNull() | (struct(*version) > col("_stored"))
            ),
            load,
        )


class CheckpointedTable(Table):
    """A table that checkpoints each load in ``leg=<n>`` partitions, so a failed load keeps its progress."""

    def begin(self, load: int) -> None:
        """Reserve a load number before any rows are written."""
        self._settle()
        self._folder.create_once(
            f"{LOAD}={load}", lambda path: PartitionedFolder(self.spark, path).create()
        )

    def append_leg(self, rows: DataFrame, load: int) -> None:
        """Append ``rows``, projected to the table's columns, as the next ``leg`` partition of ``load``."""
        self.begin(load)
        load_folder = PartitionedFolder(self.spark, f"{self.path}/{LOAD}={load}")
        rows = rows.select(*self._columns())
        load_folder.create_once(
            f"leg={load_folder.next_number('leg')}", partial(super()._write, rows)
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        super()._write(rows, f"{path}/leg=0")
