"""Folder operations on any Hadoop file system available to the Spark session."""

import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

REPLACED = ".replaced"

# URIs of the folders written by this run. Only these are ever deleted.
_written_here: set[str] = set()


def parse_partition_values(names: Iterable[str], key: str) -> list[int]:
    """Parse the partition values from names of the form ``<key>=<number>``, in ascending order."""
    return sorted(
        int(name.partition("=")[2]) for name in names if name.startswith(f"{key}=")
    )


class PartitionedFolder:
    """A folder with numbered partitions, such as ``load=0`` and ``load=1``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def address(self) -> str:
        """Return the fully qualified URI, which resolves to the same location outside Spark."""
        return self._fs.makeQualified(self._as_path(self.path)).toString()

    def exists(self, child: str = "") -> bool:
        """Return whether the folder, or the given child, exists."""
        return self._fs.exists(self._as_path(f"{self.path}/{child}"))

    def size(self, child: str = "") -> int:
        """Return the total size in bytes of the folder, or of the given child."""
        return self._fs.getContentSummary(
            self._as_path(f"{self.path}/{child}")
        ).getLength()

    def children(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string to avoid a Py4J round trip per entry.
        statuses = self._fs.listStatus(self._as_path(self.path))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def numbers(self, key: str) -> list[int]:
        """Return the values of the ``<key>=<number>`` partitions in ascending order."""
        return parse_partition_values(self.children(), key)

    def next_number(self, key: str) -> int:
        """Return the highest partition value plus one, or 0 if there are no partitions."""
        return max(self.numbers(key), default=-1) + 1

    def create(self, child: str = "") -> None:
        """Create the folder, or an empty child folder, if it does not exist."""
        self._fs.mkdirs(self._as_path(f"{self.path}/{child}"))

    def create_once(self, child: str, write: Callable[[str], None]) -> str:
        """Call ``write`` to create ``child`` if it does not exist, and return its path.

        The data is written to a hidden staging folder and then renamed, so readers never see a partial write.
        """
        if not self.exists(child):
            staging_name = f".draft-{uuid.uuid4().hex}"
            write(f"{self.path}/{staging_name}")
            _written_here.add(f"{self.address()}/{staging_name}")
            self.rename(staging_name, child)
        return f"{self.path}/{child}"

    def rename(self, child: str, name: str) -> None:
        """Rename ``child`` to ``name`` in a single operation."""
        base_uri = self.address()
        source_uri = f"{base_uri}/{child}"
        target_uri = f"{base_uri}/{name}"
        if not self._fs.rename(self._as_path(source_uri), self._as_path(target_uri)):
            raise OSError(f"Could not rename {source_uri} to {target_uri}.")
        if source_uri in _written_here:
            _written_here.remove(source_uri)
            _written_here.add(target_uri)

    def retire(self, child: str) -> None:
        """Delete or archive a superseded child so that readers no longer see it.

        A child written by this run is deleted. One from an earlier run is moved intact to ``.replaced``.
        """
        uri = f"{self.address()}/{child}"
        if uri not in _written_here:
            self.create(REPLACED)
            self.rename(child, f"{REPLACED}/{child}-{uuid.uuid4().hex}")
            log.info(
                "%s is from an earlier run, and is kept under %s/%s.",
                child,
                self.path,
                REPLACED,
            )
        elif self._fs.delete(self._as_path(uri), True):
            _written_here.remove(uri)
        else:
            raise OSError(f"Could not remove {uri}.")
