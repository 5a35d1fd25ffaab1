"""Approximate statistics computed from sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    bround,
    ceil,
    col,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from docketry.functions.text import byte_count
from docketry.functions.values import DAY_SECONDS, period_start
from docketry.operators.keyed import lookup_join, top_per_key
from docketry.operators.ordered import with_running_totals
from docketry.operators.volume import FILE_KEY, measure_files
from docketry.runtime import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_path_sketches(manifest: DataFrame) -> DataFrame:
    """Count rows with a path and build a HyperLogLog ``sketch`` of those paths per source and UTC day."""
    day = period_start(col("archived_at"), DAY_SECONDS).alias("day_start")
    # Hash the paths first: the sketch ignores empty strings, but an empty path must still be counted.
    sketch = hll_sketch_agg(xxhash64("file_path"), SKETCH_BITS).alias("sketch")
    return (
        manifest.dropna(subset="file_path")
        .groupBy("source", day)
        .agg(count("*").alias("n_rows"), sketch)
    )


def distinct_paths_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct path counts from sketches, merging sketches for the same day."""
    daily_sketches = sketches.groupBy("source", "day_start").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("source").orderBy("day_start")
    )
    estimates = {
        "approx_paths": hll_sketch_estimate("sketch"),
        "approx_paths_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return daily_sketches.withColumns(estimates).drop("sketch")


def length_quantiles(
    file_metrics: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate word and byte count percentiles per source, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [pct / 100 for pct in percentiles]
    summaries = file_metrics.groupBy("source").agg(
        count("*").alias("n_files"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx("n_words", fractions, accuracy).alias("approx_words"),
        percentile_approx("n_bytes", fractions, accuracy).alias("approx_bytes"),
    )
    exploded = summaries.select(
        "source", "n_files", inline(arrays_zip("pct", "approx_words", "approx_bytes"))
    )
    return exploded.select("source", "pct", "n_files", "approx_words", "approx_bytes")


def top_owners(manifest: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` owners by row count for each source.

    The counts are exact because partial aggregation already reduces each task's data to two numbers per
    owner. A frequent-items sketch would return fewer than ``k`` owners when there are no heavy hitters.
    """
    counts = (
        manifest.dropna(subset="owner_id")
        .groupBy("source", "owner_id")
        .agg(count("*").alias("approx_rows"))
    )
    top_k = top_per_key(counts, ["source"], [desc("approx_rows"), asc("owner_id")], k)
    source_totals = counts.groupBy("source").agg(F.sum("approx_rows").alias("n_rows"))
    return top_k.join(source_totals, "source").select(
        "source", "place", "owner_id", "approx_rows", "n_rows"
    )


def _sampling_priority() -> Column:
    """Return a deterministic pseudorandom sort key that tends to rank larger files first."""
    uniform_hash = (shiftrightunsigned(xxhash64("file_name"), 11) + 1) / 2.0**53
    return (uniform_hash / (col("n_bytes") + 1)).alias("turn")


def sample_files(
    file_sizes: DataFrame, sample_divisor: int = 10, min_files: int = 200
) -> DataFrame:
    """Sample ``1 / sample_divisor`` of each source's files, at least ``min_files``, using only name and ``n_bytes``.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). Inclusion probability grows with file size, so
    files large enough to skew the total are always included and a single ranking is enough.
    """
    file_sizes = materialize(
        file_sizes.select(*FILE_KEY, "n_bytes", _sampling_priority()), "sizes"
    )
    n_files = count("*")
    sample_sizes = file_sizes.groupBy("source").agg(
        n_files.alias("n_files"),
        F.sum("n_bytes").alias("source_bytes"),
        least(n_files, greatest(ceil(n_files / sample_divisor), lit(min_files))).alias(
            "wanted"
        ),
    )
    ranked = lookup_join(
        with_running_totals(file_sizes, ["source"], ["turn", "file_name"], rank=lit(1)),
        sample_sizes,
        ["source"],
    )
    return ranked.filter(col("rank") <= col("wanted")).drop("rank", "wanted")


def estimate_words(text_files: DataFrame, sample: DataFrame) -> DataFrame:
    """Count the words in the sample and extrapolate its words-per-byte ratio to the unsampled bytes.

    Each file's ratio is weighted by the unsampled bytes it represents, which is zero if its inclusion was certain.
    Sampled files are selected by a per-source threshold, so only one row per source is exchanged and no text is shuffled.
    """
    threshold = F.max(struct("turn", "file_name")).alias("last")
    source_thresholds = sample.groupBy("source", "n_files", "source_bytes").agg(
        threshold
    )
    sampled = (
        lookup_join(
            text_files, materialize(source_thresholds, "cut-offs"), ["source"], "inner"
        )
        .withColumn("n_bytes", byte_count("content"))
        .filter(struct(_sampling_priority(), "file_name") <= col("last"))
    )
    weight = greatest(1 / (col("last.turn") * (col("n_bytes") + 1)) - 1, lit(0.0)).cast(
        "decimal(24, 6)"
    )
    words_per_byte = try_divide(
        *(F.sum(weight * col(name)).cast("double") for name in ("n_words", "n_bytes"))
    )
    unsampled_words = zeroifnull(words_per_byte) * (
        col("source_bytes") - F.sum("n_bytes")
    )
    return (
        measure_files(sampled)
        .groupBy("source", "n_files", "source_bytes")
        .agg(
            count("*").alias("n_sampled"),
            (F.sum("n_words") + bround(unsampled_words).cast("bigint")).alias(
                "approx_words"
            ),
        )
        .withColumnRenamed("source_bytes", "n_bytes")
    )
