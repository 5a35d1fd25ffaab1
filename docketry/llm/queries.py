"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from docketry.llm import byte_bpe
from docketry.llm.columns import in_fold
from docketry.llm.exact_dedup import find_exact_duplicates
from docketry.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from docketry.llm.frames import limit_arrow_batches, store
from docketry.llm.language_model import (
    score_documents,
    score_training_documents,
    train_language_model,
)
from docketry.llm.mixing import assign_cyclic_weights, plan_mix
from docketry.llm.near_dedup import SimilarityConfig, find_near_duplicates
from docketry.llm.periodic_runs import find_runs, longest_run
from docketry.llm.quality import cotrain, extract_quality_features, score_quality
from docketry.llm.suffix_dedup import remove_duplicate_substrings
from docketry.llm.top_k import quantize, top_k_search
from docketry.llm.toxicity import score_toxicity, train_toxicity
from docketry.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from docketry.runtime import repartition_if_needed

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` for a full-text job, limiting the session's Arrow batch size and repartitioning if needed."""
    limit_arrow_batches(spark)
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are excluded from training."""
    return in_fold(2, 4)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating substrings of at least 100 bytes."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def edit_report(versions: DataFrame) -> DataFrame:
    """Report the fingerprint similarity of each ``text`` to its ``edited`` version and to document ``next_id``.

    ``doc_id`` must be unique and ``next_id`` must reference a ``doc_id``. ``n_chars`` is passed through.
    Null texts are treated as empty and long texts are not truncated. Other columns are ignored, and
    empty input produces empty output.
    """
    edited = coalesce("edited", lit("")).alias("edited")
    pairs = with_fingerprint(
        versions.select("doc_id", "next_id", "n_chars", "text", edited)
    )
    pairs = with_fingerprint(pairs, "edited", "edited_fingerprint").withColumn(
        "edited_sha256", sha2("edited", 256)
    )
    fingerprints = store(pairs.drop("text", "edited"), "fingerprints")
    fingerprint_col = col("fingerprint")
    next_fingerprints = fingerprints.select(
        col("doc_id").alias("next_id"), fingerprint_col.alias("next_fingerprint")
    )
    return fingerprints.join(next_fingerprints, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_to_hex(fingerprint_col).alias("fingerprint"),
        fingerprint_to_hex(col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprint_similarity(fingerprint_col, col("edited_fingerprint")).alias(
            "near_edited"
        ),
        fingerprint_similarity(fingerprint_col, col("next_fingerprint")).alias(
            "near_next"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content, page and combined quality scores for every document and flag which to keep."""
    features = extract_quality_features(read_documents(spark, data_dir))
    scores = score_quality(
        features, cotrain(features, training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id",
        "keep",
        "score",
        "content_score",
        "page_score",
        is_held_out().alias("held_out"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return byte_bpe.encode(
        docs, byte_bpe.Vocabulary.from_rank_file(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability under a language model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_training_documents(model).union(
        score_documents(docs.filter(held_out), model)
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by rule, falling back to character models trained on rule-labelled URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a three-word shingle similarity of at least 0.85."""
    docs = read_documents(spark, data_dir)
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    ).drop("variant")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "variant"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 neighbours of every twentieth embedding by inner product, after quantizing to steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, 20)


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and digests of its runs and collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    doc_runs = find_runs(docs).withColumn("longest", longest_run(col("runs")))
    return doc_runs.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
