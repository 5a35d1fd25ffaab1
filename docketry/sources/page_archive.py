"""Versioned archives of feed pages, in which a refetched page supersedes its previous version.

The current version of a page is resolved from metadata columns only. A version whose JSON is unchanged
is stored without a body, and ``body_load`` references the load that contains it. Each body is therefore
written once, and retrieved with a single join when needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from docketry.operators.keyed import latest_per_key
from docketry.operators.pages import RECENCY_ORDER
from docketry.runtime import materialize, scratch
from docketry.sources.key_index import KeyIndex
from docketry.sources.store import LOAD, Table
from docketry.sources.tables import RESPONSE_SCHEMA

ARCHIVE_KEY = ["range_id", "page_name"]
ARCHIVE_SCHEMA = f"{RESPONSE_SCHEMA}, page_name string, n_records int, sha256 string, body_load bigint"

_VERSION_COLUMNS = [
    "response_id",
    "range_id",
    "source",
    "skip_token",
    "received_at",
    "page_name",
    "n_records",
    "sha256",
]


def get_current_pages(archive_df: DataFrame) -> DataFrame:
    """Return the current version of each page with its body, setting ``load`` to the load that wrote the body."""
    bodies_df = archive_df.filter(col("body_load") == col(LOAD)).select(
        *ARCHIVE_KEY, "body_load", "body"
    )
    versions_df = latest_per_key(archive_df.drop("body"), ARCHIVE_KEY, [LOAD])
    pages = bodies_df.join(versions_df, [*ARCHIVE_KEY, "body_load"])
    return pages.withColumn(LOAD, col("body_load")).select(*archive_df.columns)


def compute_page_changes(
    archive_df: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
    load: int,
    order: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return the rows that ``load`` adds to an archive, given valid ``pages`` with ``sha256`` and their ``responses``.

    Incoming pages are deduplicated by key, keeping the highest version by ``order``. When ordering by recency,
    that version must be newer than the stored one. With any other order, it only has to be a different response.
    """
    incoming_df = latest_per_key(pages, ARCHIVE_KEY, order)
    stored_df = archive_df.groupBy(*ARCHIVE_KEY).agg(
        max_by(
            struct(struct(*RECENCY_ORDER).alias("recency"), "sha256", "body_load"), LOAD
        ).alias("held")
    )
    recency = struct(*RECENCY_ORDER)
    stored_recency = col("held.recency")
    same_body = col("sha256").eqNullSafe(col("held.sha256"))
    is_update = (
        recency > stored_recency
        if tuple(order) == RECENCY_ORDER
        else (recency != stored_recency) | ~same_body
    )
    upserts_df = incoming_df.join(stored_df, ARCHIVE_KEY, "left").filter(
        col("held").isNull() | is_update
    )
    body_load = (
        when(same_body, col("held.body_load")).otherwise(load).alias("body_load")
    )
    # Materialize so Spark sees how small the upserts are and can drop unneeded bodies without shuffling them.
    upserts_df = materialize(upserts_df.select(*_VERSION_COLUMNS, body_load), "winners")
    body_changed = col("body_load") == load
    with_body_df = responses.select("response_id", "body").join(
        upserts_df.filter(body_changed), "response_id"
    )
    return with_body_df.unionByName(
        upserts_df.filter(~body_changed), allowMissingColumns=True
    )


class PageArchive(Table):
    """An archive of raw page JSON under ``out_dir``, partitioned by source."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(
            spark, f"{out_dir}/pages", ARCHIVE_SCHEMA, ARCHIVE_KEY, per_source=True
        )
        self._versions = KeyIndex(
            spark,
            f"{out_dir}/index/pages",
            ARCHIVE_KEY,
            lambda loads: self.read(loads).drop("body"),
        )

    def current(self) -> DataFrame:
        """Return the current version of each page."""
        return get_current_pages(self.read()).drop(LOAD)

    def merge(
        self,
        pages: DataFrame,
        responses: DataFrame,
        load: int | None = None,
        order: Sequence[str] = RECENCY_ORDER,
        earlier: Sequence[int] | None = None,
    ) -> None:
        """Append the result of :func:`compute_page_changes` as ``load`` (default: the next load).

        Changes are computed against the ``earlier`` loads (default: all).
        """
        earlier = self.loads() if earlier is None else earlier
        load = max(earlier, default=-1) + 1 if load is None else load
        if self.has_load(load):
            return
        with scratch(self.spark):
            pages = pages.select(*dict.fromkeys([*_VERSION_COLUMNS, *order]))
            pages = materialize(pages, "offered") if earlier else pages
            self.append(
                compute_page_changes(
                    self._versions.find(pages, earlier), pages, responses, load, order
                ),
                load,
            )
