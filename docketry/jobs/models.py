"""Models that impute missing values in the corpus and help to plan downloads.

Each is trained on 80% of the labelled records, saved under ``model``, and reloaded for inference.
Its metric on the 20% holdout set is written to ``scores`` alongside a baseline.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    explode,
    expm1,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    min_by,
    mode,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.functions import paths
from docketry.functions.text import byte_count
from docketry.functions.values import DAY_SECONDS
from docketry.operators.coverage import get_stored_texts
from docketry.operators.keyed import latest_per_key, lookup_join
from docketry.operators.manifest import (
    ARCHIVE_ORDER,
    DOCUMENT_KEY,
    PAGE_KEY,
    RECORD_KEY,
    filter_word_documents,
)
from docketry.runtime import run_concurrently, materialize
from docketry.settings import DEFAULT_RULES, UNKNOWN_TERM, Rules
from docketry.sources.folders import PartitionedFolder
from docketry.sources.store import LOAD, publish_table

HOLDOUT_MODULUS = 5
NUM_HASHED_FEATURES = 512
TERMS_PER_ERA = 4

# Pseudocount for a term never observed with a feature. Smaller values give each observation more weight.
NAIVE_BAYES_SMOOTHING = 0.05


def _assign_split(label_col: str) -> Column:
    is_holdout = col("record_id") % HOLDOUT_MODULUS == 0
    return (
        when(col(label_col).isNull(), "predict")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("role") == split)


def _term_features() -> tuple[Column, Column, Column]:
    """Return the hashed features that predict a record's term: owner, page and ``updated_at`` time buckets."""

    def hash_feature(name: str, *parts: Column | str) -> Column:
        return when(isnotnull(parts[-1]), xxhash64(lit(name), *parts))

    day = unix_seconds("updated_at") / DAY_SECONDS
    periods = [hash_feature(f"{days} days", floor(day / days)) for days in (7, 60, 365)]
    return (
        hash_feature("owner", "source", "owner_id"),
        hash_feature("page", *PAGE_KEY),
        array(*periods),
    )


def _aggregate_time_votes(periods: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum term weights per ``periods`` array into the map ``by_time``, with the top term in the array ``favourite``."""
    votes = lookup_join(
        periods.distinct().withColumn("cue", explode("periods")),
        weights,
        ["cue"],
        "inner",
    )
    sums = (
        votes.select("periods", inline("votes"))
        .groupBy("periods", "term")
        .agg(F.sum("weight").alias("weight"))
    )
    return sums.groupBy("periods").agg(
        map_from_entries(collect_list(struct("term", "weight"))).alias("by_time"),
        array(F.max(struct("weight", "term"))["term"]).alias("favourite"),
    )


def _with_predicted_term(records: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``voted``: the highest-scoring term, or null if no feature is known. Ties go to the later term.

    Weights are summed within each row, which avoids aggregation state per record and term.
    Time buckets have weights for nearly every term but are shared by many records, so they are pre-aggregated.
    """
    owner, page, periods = _term_features()
    df = records
    weight_maps = weights.select("cue", map_from_entries("votes").alias("votes"))
    for name, feature in (("by_page", page), ("by_owner", owner)):
        df = (
            lookup_join(df.withColumn("cue", feature), weight_maps, ["cue"])
            .drop("cue")
            .withColumnRenamed("votes", name)
        )
    time_votes = materialize(
        _aggregate_time_votes(records.select(periods.alias("periods")), weights),
        "periods",
    )
    df = lookup_join(df.withColumn("periods", periods), time_votes, ["periods"])

    def score_term(term: Column) -> Column:
        score = sum(
            zeroifnull(try_element_at(name, term))
            for name in ("by_page", "by_owner", "by_time")
        )
        return struct(score.alias("score"), term.alias("term"))

    # Weights are positive, so a term with no page or owner weight cannot outscore the time buckets' top term.
    candidates = flatten(
        array_compact(array(map_keys("by_page"), map_keys("by_owner"), "favourite"))
    )
    return df.select(
        *records.columns,
        array_max(transform(candidates, score_term))["term"].alias("voted"),
    )


def impute_terms(
    manifest: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict every record's term with naive Bayes, without using its file path as a feature.

    Owner and page cardinality grows with the data, so the model is a weights table that is joined, not broadcast.
    """
    df = manifest.select(
        *RECORD_KEY,
        *ARCHIVE_ORDER,
        "owner_id",
        "updated_at",
        paths.own_term(col("file_path"), rules).alias("own_term"),
    )
    records = materialize(
        latest_per_key(df, RECORD_KEY, ARCHIVE_ORDER).withColumn(
            "role", _assign_split("own_term")
        ),
        "records",
    )
    train_df = _filter_split(records, "train")

    owner, page, periods = _term_features()
    features = explode(concat(array(owner, page), periods)).alias("cue")
    feature_counts = (
        train_df.select("own_term", features)
        .dropna(subset="cue")
        .groupBy("cue", "own_term")
        .count()
    )
    # Integer weights keep scores deterministic regardless of summation order.
    weight = (
        (log1p(col("count") / NAIVE_BAYES_SMOOTHING) * 1000).cast("int").alias("weight")
    )
    vote = struct(col("own_term").alias("term"), weight)
    votes = feature_counts.groupBy("cue").agg(collect_list(vote).alias("votes"))
    weights, prior = run_concurrently(
        manifest.sparkSession,
        lambda: publish_table(votes, f"{out_dir}/model/weights"),
        lambda: publish_table(
            train_df.agg(mode("own_term", True).alias("term")),
            f"{out_dir}/model/commonest_term",
        ),
    )

    predicted_term = coalesce("voted", lit(prior.first()["term"]).cast("int")).alias(
        "predicted_term"
    )
    predictions = _with_predicted_term(records, weights).select(
        *RECORD_KEY, "page_id", "role", "own_term", predicted_term
    )
    predictions = materialize(predictions, "terms")

    page_baseline = train_df.groupBy(*PAGE_KEY).agg(
        min_by("own_term", "pos").alias("guess")
    )
    test_df = lookup_join(
        _filter_split(predictions, "test"), page_baseline, PAGE_KEY
    ).fillna(UNKNOWN_TERM, ["guess"])
    model_correct, baseline_correct = (
        (col(name) == col("own_term")).cast("int")
        for name in ("predicted_term", "guess")
    )
    _publish_scores(test_df, "accuracy", model_correct, baseline_correct, out_dir)
    return predictions.select(*RECORD_KEY, "role", "own_term", "predicted_term")


def _download_features(rules: Rules) -> Column:
    """Return a struct of the features available before a document is downloaded."""
    path = col("file_path")
    era = floor(paths.own_term(path, rules) / TERMS_PER_ERA).cast("string").alias("era")
    return struct("source", "kind", paths.file_format(path).alias("file_format"), era)


def _failure_probability() -> Column:
    return vector_to_array(col("probability"))[1]


def predict_failures(
    download_log: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the probability that each logged record never yields a text, using logistic regression."""
    records = (
        download_log.dropna(subset="status")
        .groupBy(*RECORD_KEY)
        .agg(
            every(col("status") != "ok").alias("failed"),
            F.min("kind").alias("kind"),
            F.min("file_path").alias("file_path"),
        )
        .withColumns(
            {"role": _assign_split("failed"), "label": col("failed").cast("double")}
        )
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4, family="binomial"
    )
    predictions = _fit_and_predict(
        records, _download_features(rules), estimator, _failure_probability(), out_dir
    )
    errors = ((col(name) - col("label")) ** 2 for name in ("estimate", "baseline"))
    _publish_scores(
        _filter_split(predictions, "test"), "mean_squared_error", *errors, out_dir
    )
    return predictions.select(
        *RECORD_KEY, "role", "failed", col("estimate").alias("p_fail")
    )


def score_downloads(
    queue: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``p_fail`` using the latest model that :func:`predict_failures` saved in ``out_dir``, or null if none exists."""
    folder = PartitionedFolder(queue.sparkSession, f"{out_dir}/model")
    if not (loads := folder.numbers(LOAD)):
        return queue.withColumn("p_fail", lit(None).cast("double"))
    model = LogisticRegressionModel.load(f"{folder.path}/{LOAD}={loads[-1]}")
    features_df = materialize(
        queue.withColumn("profile", _download_features(rules)), "queue"
    )
    return _predict(model, features_df, _failure_probability()).select(
        *queue.columns, col("estimate").alias("p_fail")
    )


def predict_sizes(
    manifest: DataFrame,
    text_files: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each Word document's text size using ridge regression on log size. Also writes ``backlog``."""
    documents = (
        filter_word_documents(manifest, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min("record_id").alias("record_id"), F.min("kind").alias("kind"))
        .join(
            get_stored_texts(
                text_files.withColumn("n_bytes", byte_count("content")), "n_bytes"
            ),
            DOCUMENT_KEY,
            "left",
        )
        .withColumns({"role": _assign_split("n_bytes"), "label": log1p("n_bytes")})
    )
    features = struct(
        "source", "kind", paths.file_format("doc_name").alias("file_format")
    )
    estimator = LinearRegression(weightCol="weight", regParam=0.01, solver="normal")
    predictions = _fit_and_predict(
        documents, features, estimator, greatest("prediction", lit(0.0)), out_dir
    )
    predictions = predictions.withColumn("predicted_bytes", expm1("estimate"))
    errors = [F.abs(col(name) - col("label")) for name in ("estimate", "baseline")]
    run_concurrently(
        manifest.sparkSession,
        lambda: _publish_scores(
            _filter_split(predictions, "test"),
            "mean_absolute_log_error",
            *errors,
            out_dir,
        ),
        lambda: publish_table(_estimate_backlog(predictions), f"{out_dir}/backlog"),
    )
    return predictions.select(*DOCUMENT_KEY, "role", "n_bytes", "predicted_bytes")


def _estimate_backlog(predictions: DataFrame) -> DataFrame:
    """Estimate the remaining text volume per source.

    A log-scale model predicts typical sizes, so summing its predictions underestimates the long tail.
    ``expected_bytes`` corrects this bias with the actual-to-predicted ratio on the source's training documents.
    """

    def sum_for_split(column: str, split: str) -> Column:
        return F.sum(when(col("role") == split, col(column)))

    pending_bytes = zeroifnull(sum_for_split("predicted_bytes", "predict"))
    correction = coalesce(
        try_divide(
            sum_for_split("n_bytes", "train"), sum_for_split("predicted_bytes", "train")
        ),
        lit(1.0),
    )
    return predictions.groupBy("source").agg(
        count_if(col("role") == "predict").alias("n_documents"),
        pending_bytes.alias("predicted_bytes"),
        (pending_bytes * correction).alias("expected_bytes"),
    )


def _fit_and_predict(
    df: DataFrame,
    features: Column,
    estimator: Estimator,
    estimate: Column,
    out_dir: str,
) -> DataFrame:
    """Fit and save a model, then add its ``estimate`` of ``label`` and the training mean as ``baseline``.

    Rows with identical categorical ``features`` are first aggregated into weighted examples,
    so each training iteration reads a small table regardless of the input size.
    """
    df = materialize(df.withColumn("profile", features), "rows")
    # Grouping by the label's integer part keeps classes separate and does not affect the mean.
    grouped = _filter_split(df, "train").groupBy(
        "profile", floor("label").alias("level")
    )
    examples = materialize(
        grouped.agg(avg("label").alias("label"), count("*").alias("weight")), "examples"
    )
    mean = examples.agg(F.sum(col("label") * col("weight")) / F.sum("weight")).first()[
        0
    ]
    df = df.withColumn("baseline", lit(mean).cast("double"))
    if mean is None:
        return df.withColumn("estimate", col("baseline"))
    model = estimator.fit(_with_features(examples))
    folder = PartitionedFolder(df.sparkSession, f"{out_dir}/model")
    saved_model = type(model).load(
        folder.create_once(f"{LOAD}={folder.next_number(LOAD)}", model.save)
    )
    return _predict(saved_model, df, estimate)


def _with_features(df: DataFrame) -> DataFrame:
    input_cols = df.schema["profile"].dataType.names
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(df.select("*", "profile.*"))


def _predict(model: Model, df: DataFrame, estimate: Column) -> DataFrame:
    """Score each distinct ``profile`` once and join its ``estimate`` back to the input rows."""
    scored = model.transform(_with_features(df.select("profile").distinct()))
    return lookup_join(
        df,
        materialize(scored.select("profile", estimate.alias("estimate")), "scores"),
        ["profile"],
    )


def _publish_scores(
    test_df: DataFrame,
    metric: str,
    model_score: Column,
    baseline_score: Column,
    out_dir: str,
) -> None:
    scores = test_df.agg(
        count("*").alias("n_test"),
        avg(model_score).alias("model"),
        avg(baseline_score).alias("baseline"),
    )
    publish_table(scores.withColumn("metric", lit(metric)), f"{out_dir}/scores")
