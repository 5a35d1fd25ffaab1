"""A quality classifier built by co-training (Blum and Mitchell, 1998).

One logistic classifier uses the *content* view: character, word and repetition features. The other
uses the *page* view: metadata, size and layout features. In each round, both score all unlabelled
documents, and each adds its most confident predictions to the other's training set as pseudo-labels.
Finally, the two classifiers are calibrated and blended on a labelled holdout set.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from docketry.llm.arrays import (
    flatten_bytes,
    list_array_to_matrix,
    owners,
    matrix_to_list_array,
    run_starts,
    splitmix64,
    slices,
    split_words,
    hash_words,
)
from docketry.llm.columns import doc_id, variant, text_or_empty
from docketry.llm.frames import sample_labels, store
from docketry.llm.logistic import (
    log_odds_to_probability,
    fit_logistic,
    predict_log_odds,
)

# Byte classes, numbered from 1. Class 0 covers lower-case and non-ASCII letters.
_BYTE_CLASS_MEMBERS = (ascii_uppercase, digits, " \t", "\r\n", punctuation, ".,;:'")
_N_BYTE_CLASSES = len(_BYTE_CLASS_MEMBERS) + 1
_WORD_LENGTHS, _SIZE_CLASSES = 12, 12
_VIEWS = ("content", "page")
_OTHER_VIEW = {"content": "page", "page": "content"}
_CALIBRATION_FOLDS = 4
_MIN_AGREEMENT = 0.3
_RIDGE = 5.0


@dataclass(frozen=True)
class QualityModel:
    """Calibrated logistic weights per view, blending weights, and the number of pseudo-labels used in training."""

    views: Mapping[str, np.ndarray]
    blend: np.ndarray
    n_pseudo_labels: int


def extract_quality_features(
    docs: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    word_buckets: int = 128,
    metadata_buckets: int = 128,
) -> DataFrame:
    """Materialize ``content`` and ``page`` features for training and scoring, reading each full text once.

    ``metadata`` lists the page's categorical columns, such as source or host. Words and categories are
    hashed into ``word_buckets`` and ``metadata_buckets`` buckets. More buckets reduce collisions, but
    need more labels and cost four bytes each per labelled row. Null metadata is its own category, and
    null text is treated as empty. Other columns are ignored.
    """
    buckets = [
        pmod(xxhash64(lit(name), col(name)), lit(metadata_buckets)) for name in metadata
    ]

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, word_offsets = split_words(batch["text"])
            categories = list_array_to_matrix(batch["buckets"], len(metadata))
            views = {
                "content": _content_features(
                    batch["text"], words, word_offsets, word_buckets
                ),
                "page": _page_features(
                    batch["text"], np.diff(word_offsets), categories, metadata_buckets
                ),
            }
            features = {
                view: matrix_to_list_array(matrix.astype(np.float32))
                for view, matrix in views.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "variant": batch["variant"]} | features
            )

    hashed_metadata = array(*buckets).cast("array<bigint>").alias("buckets")
    inputs = docs.select(doc_id(), variant(), text_or_empty(), hashed_metadata)
    schema = "doc_id bigint, variant bigint, content array<float>, page array<float>"
    return store(
        inputs.mapInArrow(featurize_batches, schema).withColumn(
            "row_no", monotonically_increasing_id()
        ),
        "features",
    )


def cotrain(
    features: DataFrame,
    labels: DataFrame,
    max_labelled: int = 40_000,
    n_exchanges: int = 3,
    max_per_exchange: int = 2_000,
    min_confidence: float = 0.95,
) -> QualityModel:
    """Co-train on at most ``max_labelled`` ``(doc_id, quality)`` rows, treating all other documents as unlabelled.

    In each round, a view pseudo-labels at most ``max_per_exchange`` documents, capped at a tenth of the
    labelled training set and stratified by its class ratio. Ties are broken by smallest id. Null labels
    are ignored, and labelled rows are deduplicated. With no labels, pseudo-labelling is skipped and
    every document scores 0.5.
    """
    sample = sample_labels(labels, "quality", max_labelled)
    labelled = features.drop("row_no").join(broadcast(sample), "doc_id").distinct()
    labelled = labelled.orderBy("doc_id", "variant").limit(max_labelled)
    labelled = store(labelled, "labelled")
    is_holdout = col("variant") % _CALIBRATION_FOLDS == 0
    train_set = labelled.filter(~is_holdout).toArrow()
    n_features = features.select(
        [size(view).alias(view) for view in _VIEWS]
    ).first() or dict.fromkeys(_VIEWS, 1)
    examples = {view: train_set.select([view, "label"]) for view in _VIEWS}
    weights = {
        view: _fit_view(view, examples[view], n_features[view]) for view in _VIEWS
    }

    class_counts = np.bincount(train_set["label"].to_numpy(), minlength=2)
    quotas = (
        np.ceil(class_counts * min(0.1, max_per_exchange / max(len(train_set), 1)))
        .astype(int)
        .tolist()
    )
    unlabelled = features.join(broadcast(sample), "doc_id", "left_anti")
    n_pseudo_labels = 0
    for _ in range(n_exchanges if len(train_set) else 0):
        pseudo_labels = store(
            _select_pseudo_labels(unlabelled, weights, quotas, min_confidence), "picks"
        )
        pseudo_examples = (
            features.join(broadcast(pseudo_labels), "row_no")
            .toArrow()
            .sort_by("variant")
        )
        for view in _VIEWS:
            new_examples = pseudo_examples.filter(
                pc.field("teacher") == _OTHER_VIEW[view]
            ).select([view, "label"])
            examples[view] = pa.concat_tables(
                [examples[view], new_examples], promote_options="default"
            )
            weights[view] = _fit_view(view, examples[view], n_features[view])
        unlabelled = unlabelled.join(broadcast(pseudo_labels), "row_no", "left_anti")
        n_pseudo_labels = n_pseudo_labels + len(pseudo_examples)
    return QualityModel(
        *_calibrate(weights, labelled.filter(is_holdout).toArrow()), n_pseudo_labels
    )


def score_quality(
    features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row of ``features`` without a shuffle, returning ``doc_id, content_score, page_score, score, keep``.

    Scores are probabilities of good quality, and ``threshold`` is inclusive. Ids are passed through,
    so they may be null or duplicated. Empty input produces empty output.
    """
    log_odds = features.select(
        "doc_id",
        *[
            predict_log_odds(col(view), model.views[view]).alias(view)
            for view in _VIEWS
        ],
    )
    score = log_odds_to_probability(predict_log_odds(array(*_VIEWS), model.blend))
    view_scores = [
        log_odds_to_probability(col(view)).alias(f"{view}_score") for view in _VIEWS
    ]
    return log_odds.select(
        "doc_id", *view_scores, score.alias("score"), (score >= threshold).alias("keep")
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    weights: Mapping[str, np.ndarray],
    quotas: Sequence[int],
    min_confidence: float,
) -> DataFrame:
    """Select each view's most confident rows, with the source view (``teacher``) and its predicted ``label``.

    A linear model is most confident on outliers, so a label is rejected if the other view strongly disagrees.
    """
    log_odds = [
        predict_log_odds(col(view), weights[view]).alias(view) for view in _VIEWS
    ]
    scored = store(unlabelled.select("row_no", "doc_id", "variant", *log_odds), "pool")
    pseudo_labels = []
    for view in _VIEWS:
        for label, quota in enumerate(quotas):
            margin, other_margin = (
                col(name) * (2 * label - 1) for name in (view, _OTHER_VIEW[view])
            )
            confident = scored.filter(
                (log_odds_to_probability(margin) >= min_confidence)
                & (log_odds_to_probability(other_margin) >= _MIN_AGREEMENT)
            )
            confident = confident.orderBy(margin.desc(), "doc_id", "variant")
            pseudo_labels.append(
                confident.limit(quota).select(
                    "row_no", lit(view).alias("teacher"), lit(label).alias("label")
                )
            )
    return reduce(DataFrame.union, pseudo_labels)


def _fit_view(view: str, examples: pa.Table, n_features: int) -> np.ndarray:
    """Fit logistic regression on standardised features and return weights on the original feature scale."""
    if not len(examples):
        return np.zeros(n_features + 1)
    features = list_array_to_matrix(examples[view], n_features)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.02)
    weights = fit_logistic(
        (features - mean) / scale, examples["label"].to_numpy(), _RIDGE
    )
    return np.append(weights[:-1] / scale, weights[-1] - weights[:-1] / scale @ mean)


def _calibrate(
    weights: Mapping[str, np.ndarray], holdout: pa.Table
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Platt-scale each view and fit their blend. With few rows, the priors leave views unscaled and average them."""
    labels = holdout["label"].to_numpy()
    calibrated = {}
    log_odds = []
    for view in _VIEWS:
        raw_log_odds = (
            list_array_to_matrix(holdout[view], len(weights[view]) - 1)
            @ weights[view][:-1]
            + weights[view][-1]
        )
        slope, intercept = fit_logistic(
            raw_log_odds[:, None], labels, _RIDGE, prior=np.array([1.0, 0.0])
        )
        calibrated[view] = slope * weights[view] + np.append(
            np.zeros_like(weights[view][:-1]), intercept
        )
        log_odds.append(slope * raw_log_odds + intercept)
    return calibrated, fit_logistic(
        np.column_stack(log_odds), labels, _RIDGE, prior=np.array([0.5, 0.5, 0.0])
    )


def _histograms(
    row_ids: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency, per row."""
    counts = np.bincount(row_ids * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _content_features(
    texts: pa.Array, words: pa.Array, word_offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Compute byte-class bigram, word length and hashed word histograms, plus word and trigram repetition rates."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASS_MEMBERS, 1):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = flatten_bytes(texts)
    classes = byte_to_class[data]
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[offsets] = 0
    bigram_features = _histograms(
        owners(offsets),
        prev_classes[:-1] * _N_BYTE_CLASSES + classes,
        len(texts),
        _N_BYTE_CLASSES**2,
    )

    row_ids = owners(word_offsets)
    n_words = np.maximum(np.diff(word_offsets), 1)
    hashes = hash_words(words)
    length_bins = np.minimum(pc.binary_length(words).to_numpy(), _WORD_LENGTHS) - 1
    trigrams = splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    is_same_doc = row_ids[:-2] == row_ids[2:]
    repetition_features = []
    for ngrams, ngram_row_ids in (
        (hashes, row_ids),
        (trigrams[is_same_doc], row_ids[2:][is_same_doc]),
    ):
        keys = np.sort(ngram_row_ids << 40 | (ngrams >> 24).astype(np.int64))
        first_indices = run_starts(keys)
        n_duplicates = np.diff(first_indices, append=len(keys)) - 1.0
        repetition_features.append(
            np.bincount(keys[first_indices] >> 40, n_duplicates, len(texts)) / n_words
        )
        repetition_features.append(
            np.sqrt(np.bincount(keys[first_indices] >> 40, n_duplicates**2, len(texts)))
            / n_words
        )
    return np.column_stack(
        [
            bigram_features,
            _histograms(row_ids, length_bins, len(texts), _WORD_LENGTHS),
            _histograms(
                row_ids, (hashes % n_buckets).astype(np.int64), len(texts), n_buckets
            ),
            *repetition_features,
        ]
    )


def _page_features(
    texts: pa.Array, n_words: np.ndarray, buckets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Compute hashed metadata, a one-hot size class, and log-scaled size, line count, line length and bytes per word."""
    n_bytes = pc.binary_length(texts).to_numpy()
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    size_classes = np.minimum(np.log2(n_words + 1).astype(int), _SIZE_CLASSES - 1)
    layout = [
        n_bytes,
        n_lines,
        n_bytes / n_lines,
        n_words / n_lines,
        n_bytes / np.maximum(n_words, 1),
    ]
    categories = (buckets[:, :, None] == np.arange(n_buckets)).sum(axis=1)
    return np.column_stack(
        [categories, np.eye(_SIZE_CLASSES)[size_classes], *map(np.log1p, layout)]
    )
