"""Look up a load's keys across all earlier loads without shuffling the stored data.

An index is a projection of a table, stored as bucketed Parquet and sorted by key hash. Lookup keys
are distributed to match the buckets, so the index side of the join needs no shuffle. Small key sets
are pushed down as a filter instead, which lets Spark prune buckets and row groups.
The bucket count depends on data size, not cluster size. An index part is only repartitioned when it
is smaller than the set of lookup keys, since its few buckets would otherwise limit parallelism.

Parts of similar size are compacted as loads are added, so the part count grows logarithmically with
table size. An index contains only derived data and is synced with its table on every lookup.
"""

import math
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from docketry.runtime import materialize
from docketry.sources.bucketed import read_bucketed, write_bucketed
from docketry.sources.folders import PartitionedFolder
from docketry.sources.tables import get_schema_ddl

BUCKET_BYTES = 32 * 1024 * 1024
# Approximate size of an entry in Parquet, used to estimate the bucket count before writing.
ENTRY_BYTES = 64
# Up to this size, rewriting a part is cheaper than opening an extra part on every lookup.
SMALL_PART_BYTES = 8 * 1024 * 1024
MAX_FILTER_KEYS = 1000

_SLOT = "key_hash"


class KeyIndex:
    """An index on ``keys``, stored at ``path``, of the rows that ``entries`` returns for a list of loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        entries: Callable[[list[int]], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._entries = entries

    def find(self, lookup_keys: DataFrame, loads: Collection[int]) -> DataFrame:
        """Index any missing ``loads``, then return the entries that match ``lookup_keys``.

        Keys are matched by hash, so callers must join the result on the actual keys. The result may
        contain duplicates if an earlier call was interrupted.
        """
        if not loads:
            return self._entries([])
        folder = PartitionedFolder(self._spark, self._path)
        if missing_loads := sorted(set(loads) - set(folder.numbers("covers"))):
            self._add(folder, missing_loads)
        parts = [
            self._read(f"{folder.path}/part={number}")
            for number in folder.numbers("part")
        ]
        key_hashes = materialize(
            self._slotted(lookup_keys).select(_SLOT).distinct(), "keys"
        )
        filter_values = [
            str(key_hash) for (key_hash,) in key_hashes.head(MAX_FILTER_KEYS + 1)
        ]
        if len(filter_values) > MAX_FILTER_KEYS:
            n_tasks = _estimate_bucket_count(key_hashes.count())
            parts = [
                (
                    part
                    if len(part.inputFiles()) >= n_tasks
                    else part.repartition(n_tasks, _SLOT)
                )
                for part in parts
            ]
            matches = [part.join(key_hashes, _SLOT, "left_semi") for part in parts]
        else:
            matches = [
                part.filter(f"{_SLOT} IN ({', '.join(filter_values) or 'NULL'})")
                for part in parts
            ]
        return reduce(DataFrame.unionByName, matches).drop(_SLOT)

    def _slotted(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _SLOT, xxhash64(*[col(key).cast("string") for key in self._keys])
        )

    def _add(self, folder: PartitionedFolder, loads: list[int]) -> None:
        """Write the entries for ``loads`` as a new part, compacting existing parts into it.

        Compaction starts at the oldest part that is either small or no larger than all newer parts combined.
        """
        parts = [f"part={number}" for number in folder.numbers("part")]
        sizes = [folder.size(part) for part in parts]
        while parts and sizes[0] > max(SMALL_PART_BYTES, sum(sizes[1:])):
            del parts[0], sizes[0]
        part_dfs = [self._read(f"{folder.path}/{part}") for part in parts]
        new_entries = self._entries(loads)
        entries = reduce(DataFrame.unionByName, part_dfs, self._slotted(new_entries))
        n_buckets = _estimate_bucket_count(new_entries.count(), sum(sizes))
        folder.create_once(
            f"part={folder.next_number('part')}",
            partial(write_bucketed, entries, _SLOT, n_buckets),
        )
        for load in loads:
            folder.create(f"covers={load}")
        for part in parts:
            folder.retire(part)

    def _read(self, path: str) -> DataFrame:
        return read_bucketed(self._spark, path, self._schema, _SLOT)

    @cached_property
    def _schema(self) -> str:
        return get_schema_ddl(self._slotted(self._entries([])))


def _estimate_bucket_count(n_entries: int, stored_bytes: int = 0) -> int:
    return max(math.ceil((n_entries * ENTRY_BYTES + stored_bytes) / BUCKET_BYTES), 1)
