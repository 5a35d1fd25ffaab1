"""Mix sources to target weights by entropy balancing, using only DataFrame functions.

Among all sampling rates that meet each source's target word count, entropy balancing (Hainmueller, 2012)
picks those closest in relative entropy to sampling every document once. They have the form
``min(max_copies, exp(tilt * size))`` with one tilt per source, and the tilts minimise a convex dual.
Newton's method solves for them with one aggregation per iteration. Sources stay in tables throughout, so
their number is unbounded, and no step collects a whole source into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    min_by,
    nullifzero,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.llm.columns import count_words, doc_id, text_or_empty
from docketry.llm.frames import pack_rows, unique_column_name, store
from docketry.operators.keyed import lookup_join
from docketry.operators.ordered import with_running_totals

_TOLERANCE = 1e-5
_MAX_STEPS = 60
# Decimal sums are order-independent, so the tilts are deterministic across reruns.
_DECIMAL_TYPE = "decimal(38, 9)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = store(docs.select(_stratum(), "source").distinct(), "sources")
    numbered = with_running_totals(sources, [], ["stratum"], place=lit(1))
    weight = get(
        lit([float(value) for value in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, rate, copies`` for each row of ``docs``.

    A budget of ``share`` times the total word count is allocated to sources in proportion to ``weights``.
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed.
    Documents are never split, so a source's ``taken`` words differ from its target by at most half a
    document. ``seed`` controls sampling and tie-breaking.

    A null source forms its own stratum, and sources without a positive weight are not sampled. Null or
    empty text has size 0 and is sampled once. Text is never truncated for counting or sampling. Rows with
    the same ID (including null), source and size are sampled together as one document. Other columns
    are ignored, and empty input gives an empty result.
    """
    sampled = _sample_documents(docs, weights, share, max_copies, seed)
    exploded = sampled.withColumn("repeat", explode(sequence(lit(1), "n_rows")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return exploded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return as many copies of each row of ``docs`` as :func:`plan_mix` assigns, with all columns unchanged."""
    sampled = _sample_documents(docs, weights, share, max_copies, seed).filter(
        col("copies") > 0
    )
    copy_counts = sampled.select(
        struct("doc_id", "stratum", "size").alias("key"), "copies"
    )
    selected = lookup_join(
        pack_rows(docs, struct(doc_id(), _stratum(), _size())),
        copy_counts,
        ["key"],
        "inner",
    )
    copy_col = unique_column_name(docs, "copy_no")
    return selected.select(
        "row.*", explode(sequence(lit(1), "copies")).alias(copy_col)
    ).drop(copy_col)


def _stratum() -> Column:
    """Encode the source as a non-null join key that sorts null sources last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "stratum"
    )


def _size() -> Column:
    return count_words(text_or_empty()).alias("size")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("weight") > 0, capped_rate).otherwise(0.0)


def _sample_documents(
    docs: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    if share <= 0 or max_copies < 1:
        raise ValueError("share must be positive and max_copies at least 1.")
    doc_sizes = docs.select(doc_id(), "source", _stratum(), _size())
    units = doc_sizes.groupBy(*doc_sizes.columns).agg(
        count("*").alias("n_rows"), F.sum("size").alias("words")
    )
    units = store(units, "sizes")
    histogram = units.groupBy("stratum", "size").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("words").alias("words")
    )
    histogram = store(histogram, "histogram")
    tilts = _solve_tilts(
        histogram, _with_targets(histogram, weights, share, max_copies), max_copies
    )
    doc_rates = lookup_join(units, tilts, ["stratum"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    return _round_to_copies(doc_rates, seed)


def _with_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return one row per source, with ``target`` set to its weight times a common scale, capped at its capacity."""
    size_stats = histogram.groupBy("stratum").agg(
        F.sum("words").alias("source_size"),
        F.min(nullifzero("size")).alias("shortest"),
        try_divide(F.sum("words"), F.sum(when(col("size") > 0, col("n_rows")))).alias(
            "typical"
        ),
        F.max("size").alias("longest"),
    )
    source_weights = weights.groupBy(_stratum()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = size_stats.join(source_weights, "stratum", "left").withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "capacity": col("source_size") * max_copies,
        }
    )
    sources = store(sources, "sources")
    has_weight = col("weight") > 0
    total_words, total_capacity = sources.agg(
        F.sum("source_size"), F.sum(when(has_weight, col("capacity")))
    ).first()
    # Water-filling: sort by descending capacity per unit weight, and assume for each prefix that only its
    # sources are below capacity. Each candidate scale is a lower bound, and the maximum is the true scale.
    active_sources = sources.filter(has_weight).withColumn(
        "tightness", -col("capacity") / col("weight")
    )
    candidates = with_running_totals(
        active_sources,
        [],
        ["tightness", "stratum"],
        free=col("capacity"),
        pull=col("weight"),
    )
    remaining_budget = col("free") + (
        share * (total_words or 0) - (total_capacity or 0)
    )
    scale = candidates.agg(F.max(remaining_budget / col("pull"))).first()[0] or 0.0
    return sources.withColumn(
        "target", least(col("capacity").cast("double"), col("weight") * scale)
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt``, bracketed by the tilts implied by its longest and shortest documents."""
    log_ratio = log(try_divide("target", "source_size"))
    estimates = {
        stat: zeroifnull(try_divide(log_ratio, col(stat)))
        for stat in ("shortest", "typical", "longest")
    }
    at_capacity = col("target") >= col("capacity")
    state = sources.select(
        "stratum",
        "source_size",
        "weight",
        "target",
        when(at_capacity, estimates["shortest"])
        .otherwise(estimates["typical"])
        .alias("tilt"),
        least(estimates["shortest"], estimates["longest"]).alias("low"),
        greatest(estimates["shortest"], estimates["longest"]).alias("high"),
    )
    for _ in range(_MAX_STEPS):
        state = store(_newton_step(histogram, state, max_copies), "tilts")
        if state.filter(~col("settled")).isEmpty():
            return state.drop("low", "high", "settled")
    raise ArithmeticError(f"The sampling rates did not settle in {_MAX_STEPS} steps.")


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Apply one Newton step to each source's tilt, falling back to bisection if it would leave the bracket.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal.
    The step is taken on the log of the expected word count, which is nearly linear in the tilt.
    """
    rate = _sampling_rate(max_copies)
    weighted_words = rate * col("words")
    state_cols = [name for name in state.columns if name != "settled"]
    moments = (
        lookup_join(histogram, state, ["stratum"])
        .groupBy(*state_cols)
        .agg(
            F.sum(weighted_words.cast(_DECIMAL_TYPE)).cast("double").alias("expected"),
            F.sum(
                when(rate < max_copies, weighted_words * col("size")).cast(
                    _DECIMAL_TYPE
                )
            )
            .cast("double")
            .alias("curvature"),
        )
    )
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    converged = F.abs(expected - target) <= greatest(target * _TOLERANCE, lit(0.01))
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton = tilt + log(try_divide(target, expected)) * try_divide(
        expected, col("curvature")
    )
    next_tilt = (
        when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    return moments.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
    ).select(*state_cols, "settled")


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Assign each document ``floor(rate)`` copies, then give one extra copy to enough documents to meet the target.

    Extra copies are assigned by Pareto order sampling (Rosén, 1997), so the inclusion probability follows
    the fractional part of the rate. The unselected document that best closes the remaining gap also gets one.
    """
    base_copies = floor("rate")
    fraction = col("rate") - base_copies
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "size", lit(seed)), 12) + 0.5
    ) / 2.0**52
    sort_key = when(
        fraction > 0, log(uniform / (1 - uniform)) - log(fraction / (1 - fraction))
    ).otherwise(0.0)
    eligible_words = when(fraction > 0, col("words")).otherwise(0)
    ranked = with_running_totals(
        doc_rates.withColumn("turn", sort_key),
        ["stratum"],
        ["turn", "doc_id", "size"],
        served=eligible_words,
    )
    base_totals = doc_rates.groupBy("stratum").agg(
        F.sum(base_copies * col("words")).alias("certain")
    )
    budget = col("target") - col("certain")
    ranked = lookup_join(ranked, base_totals, ["stratum"]).withColumn(
        "fits", (fraction > 0) & (col("served") <= budget)
    )
    allocated_words = zeroifnull(F.max(when(col("fits"), col("served"))))
    gaps = ranked.groupBy("stratum").agg((F.max(budget) - allocated_words).alias("gap"))
    unselected = lookup_join(
        ranked.filter((fraction > 0) & ~col("fits")), gaps, ["stratum"]
    )
    best_fit = min_by(
        "served", struct(F.abs(col("words") - col("gap")), "served")
    ).alias("last_served")
    best_fits = (
        unselected.filter(col("words") < 2 * col("gap"))
        .groupBy("stratum")
        .agg(best_fit)
    )
    round_up = col("fits") | (
        (fraction > 0) & col("served").eqNullSafe(col("last_served"))
    )
    return lookup_join(ranked, store(best_fits, "last"), ["stratum"]).withColumn(
        "copies", base_copies + round_up.cast("int")
    )
