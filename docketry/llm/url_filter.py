"""URL filtering with rules and character n-gram language models, using only built-in DataFrame functions.

URLs that match a rule get its verdict and serve as training data for two character-level Markov models,
one for allowed and one for blocked URLs. Witten-Bell smoothing lets each model favour the longest
context with enough observations. Unmatched URLs are classified by their mean log-likelihood ratio
per character, calibrated on a holdout set of rule-labelled URLs.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from docketry.llm.columns import ascii_lower
from docketry.llm.frames import store
from docketry.operators.keyed import lookup_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """A ``verdict`` for URLs on a lower-case ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path written together, as in ``example.com/en/``."""
        return self.host + self.path


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its longest matching ``rule``, and that rule's verdict as ``ruled``.

    Ties go to the rule with the longer host, then to the blocking rule. Existing columns with these
    four names are overwritten, and all others are passed through.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(
            f"A rule either allows or blocks, not {sorted(unknown_verdicts)}."
        )
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
            reverse=True,
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    url_parts = {
        "host": ascii_lower(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)),
        "path": regexp_extract("url", _HOST_AND_PATH_PATTERN, 2),
    }
    return urls.withColumns(url_parts).withColumns(
        {"rule": best_match[0], "ruled": best_match[1]}
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, log_ratio, block_chance`` for each row of ``pages``.

    The models use up to ``order`` characters of context. A URL that matches no rule is blocked if its
    ``block_chance`` exceeds ``threshold``. If either verdict has no training examples, the models
    cannot be trained and ``block_chance`` is 0.

    Null URLs are treated as empty. A URL without ``://`` has an empty host and path and is classified by
    the models. URLs are deduplicated for training and scored without truncation. Ids are passed
    through and other columns are ignored. Empty input gives an empty result.
    """
    page_urls = pages.select(
        "page_id", coalesce(col("url").cast("string"), lit("")).alias("url")
    )
    urls = apply_rules(page_urls.select("url").distinct(), rules).withColumns(
        {
            "url_no": monotonically_increasing_id(),
            "spared": xxhash64("url") % _CALIBRATION_FOLDS == 0,
        }
    )
    urls = store(urls, "urls")
    padded = concat(lit(_START * order), ascii_lower(col("url")), lit(_END))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    train_label = when(~col("spared"), col("ruled"))
    ngrams = urls.select(
        "url_no", train_label.alias("teaches"), explode_outer(ngram_array).alias("gram")
    )
    counts = ngrams.groupBy("gram").agg(
        *[count_if(col("teaches") == label).alias(label) for label in VERDICTS]
    )
    ratios = store(
        _compute_log_likelihood_ratios(store(counts, "grams"), order), "ratios"
    )
    # Average as decimals so the result does not depend on summation order.
    mean_ratio = (
        avg(col("log_ratio").cast("decimal(18, 9)")).cast("double").alias("log_ratio")
    )
    scored = store(
        urls.join(
            lookup_join(ngrams, ratios, ["gram"]).groupBy("url_no").agg(mean_ratio),
            "url_no",
        ),
        "scored",
    )
    predictions = lookup_join(
        page_urls,
        scored.withColumn("block_chance", _fit_block_probability(scored)),
        ["url"],
    )
    verdict = coalesce(
        "ruled", when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    )
    return predictions.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        "block_chance",
    )


def _compute_log_likelihood_ratios(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character given its context."""
    suffixes = ngram_counts.withColumn(
        "depth", explode(lit(list(range(order + 1))))
    ).withColumn("ending", right("gram", col("depth") + 1))
    suffix_counts = suffixes.groupBy("ending").agg(
        *[F.sum(label).alias(label) for label in VERDICTS]
    )
    suffix_counts = suffix_counts.withColumn(
        "context", left("ending", length("ending") - 1)
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *[F.sum(label).alias(f"{label}_total") for label in VERDICTS],
        *[count_if(col(label) > 0).alias(f"{label}_kinds") for label in VERDICTS],
    )
    suffix_stats = lookup_join(suffix_counts, context_counts, ["context"]).drop(
        "context"
    )
    levels = lookup_join(
        suffixes.select("gram", "depth", "ending"), suffix_stats, ["ending"]
    )
    sorted_levels = sort_array(
        collect_list(struct("depth", *suffix_stats.drop("ending").columns))
    )

    def estimate_prob(label: str) -> Column:
        def interpolate(acc: Column, level: Column) -> Column:
            n_types = level[f"{label}_kinds"]
            return coalesce(
                try_divide(
                    level[label] + n_types * acc, level[f"{label}_total"] + n_types
                ),
                acc,
            )

        return aggregate("ladder", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    ngram_stats = levels.groupBy("gram").agg(sorted_levels.alias("ladder"))
    return ngram_stats.select(
        "gram",
        (log(estimate_prob(BLOCK)) - log(estimate_prob(ALLOW))).alias("log_ratio"),
    )


def _fit_block_probability(scored: DataFrame) -> Column:
    """Return the posterior block probability from two equal-variance Gaussians fitted to labelled holdout log ratios.

    Falls back to the raw log ratio as the log-odds if the holdout set lacks a class or its blocked mean is not higher.
    """
    groups = scored.dropna(subset="ruled").groupBy("ruled", "spared")
    moments = groups.agg(
        count("*").alias("n"),
        avg("log_ratio").alias("mean"),
        var_pop("log_ratio").alias("var"),
    )
    group_stats = {(row.ruled, row.spared): row for row in moments.collect()}
    if any((label, False) not in group_stats for label in VERDICTS):
        return lit(0.0)
    log_odds = col("log_ratio")
    allowed = group_stats.get((ALLOW, True))
    blocked = group_stats.get((BLOCK, True))
    if allowed and blocked and blocked.mean > allowed.mean:
        variance = max(
            (allowed.n * allowed.var + blocked.n * blocked.var)
            / (allowed.n + blocked.n),
            _MIN_VARIANCE,
        )
        slope = (blocked.mean - allowed.mean) / variance
        midpoint = (blocked.mean + allowed.mean) / 2
        log_odds = (log_odds - midpoint) * slope + math.log(blocked.n / allowed.n)
    return 1 / (1 + exp(-log_odds))
