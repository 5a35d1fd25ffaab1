"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar (``clause_grammar``) is fixed. Training learns two things from labels: a lexicon of insulting
words and stems in any language, and a calibration that maps clause weight and text length to a probability.
"""

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    greatest,
    least,
    make_valid_utf8,
    when,
    zeroifnull,
)

from docketry.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    owners,
    slices,
    iter_text_slices,
)
from docketry.llm.clause_grammar import GRAMMAR_WORDS, Clause, Grammar, Symbol
from docketry.llm.columns import count_words, doc_id, variant, text_or_empty
from docketry.llm.frames import sample_labels, store
from docketry.llm.logistic import log_odds_to_probability, fit_logistic, sigmoid

# Default English insults. Training labels can override them.
SEED_INSULTS = "asshole bastard cretin dumb idiot idiots imbecile jerk loser losers moron morons scum stupid".split()

# A lexicon entry is either a word or a stem of one of these lengths followed by an asterisk.
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_STEM_FORMS = 3
# Prior log-odds of being an insult: very likely for seed words, about one in a thousand for other words.
_SEED_LOG_ODDS, _OTHER_LOG_ODDS = 3.0, -7.0
_MIN_WEIGHT = 0.1
# A clause reaches this weight only if it targets someone or contains multiple attacks.
_TARGETED_CLAUSE_WEIGHT = 1.5
_CALIBRATION_FOLDS = 4
_SLICE_BYTES = 1 << 21

# Byte classes: 0 = separator, 1 = part of a word, 2 = standalone punctuation token.
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
] = 1
_BYTE_CLASSES[list(b'.!?;,:"\n')] = 2
# Map Unicode punctuation to ASCII. The last pattern blanks other non-ASCII symbols, such as emoji, but keeps accents.
_CHAR_REPLACEMENTS = {
    "[«»“”„「」『』]": '"',
    "[。！？；؟।]": ".",
    "[，、：،—]": ",",
    r"[^\pL\pN\pM\x00-\x7F]|[\x{FE00}-\x{FE0F}\x{20E3}]": " ",
}
_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "weight": pa.float64()})
)
_SCORE_SCHEMA = "score double, weight double, n_tokens bigint, clauses array<struct<start: bigint, stop: bigint, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Trainable parameters for toxicity scoring. The defaults work without training.

    Attributes:
        insults: The weight, from 0 to 1, of each insulting word or ``stem*``.
        calibration: Logistic regression coefficients for log clause weight and log length, then the intercept.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1.0)
    )
    calibration: tuple[float, float, float] = (4.0, 0.0, -4.0)

    def assess(self) -> Column:
        """Score the ``text`` column as a struct of ``score``, total ``weight``, ``n_tokens`` and matched ``clauses``."""
        lexicon = {
            entry: (Symbol.INSULT, weight) for entry, weight in self.insults.items()
        }
        lexicon |= {
            word: (symbol, 1.0)
            for symbol, words in GRAMMAR_WORDS.items()
            for word in words.split(" ")
        }
        symbols, weights = zip(*lexicon.values(), (Symbol.WORD, 0.0))
        scorer = _Scorer(
            Grammar(),
            pa.array(lexicon),
            np.array(symbols, np.uint8),
            np.array(weights),
            self.calibration,
        )

        def run(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    scorer.assess(chunk)
                    for chunk in iter_text_slices(texts, _SLICE_BYTES)
                ]
            )

        return arrow_udf(run, _SCORE_SCHEMA)(make_valid_utf8(text_or_empty()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, weight, n_tokens, clauses`` for each row of ``docs``, without a shuffle.

    Scores range from 0 to 1 and depend only on the full text, so identical texts get the same score. Null
    or empty text matches no clauses. Ids are passed through and may be null or duplicated. Other columns
    are ignored. Empty input gives an empty result.
    """
    return docs.select(doc_id(), model.assess().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that score strictly below ``threshold``, with all columns unchanged."""
    return docs.filter(model.assess()["score"] < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 100_000,
    max_entries: int = 1_000_000,
) -> ToxicityModel:
    """Train the insult lexicon and calibration on at most ``max_labelled`` rows of ``(doc_id, toxic)``.

    Lexicon entries are selected on evidence alone. Every task holds the lexicon in memory, so training
    fails if more than ``max_entries`` qualify. The calibration is fitted on a held-out quarter of the texts,
    using a lexicon trained on the rest, so it reflects errors on unseen text. Null labels are ignored.
    Returns the default model unless both the toxic and the clean class contain words.
    """
    sample = sample_labels(labels, "toxic", max_labelled)
    texts = docs.select(
        doc_id(), variant(), make_valid_utf8(text_or_empty()).alias("text")
    )
    labelled = store(
        texts.join(broadcast(sample), "doc_id").select("variant", "label", "text"),
        "labelled",
    )
    word_counts = dict(
        labelled.groupBy("label").agg(F.sum(count_words(col("text")))).collect()
    )
    if not (word_counts.get(0) and word_counts.get(1)):
        return ToxicityModel()
    log_odds = _insult_log_odds(word_counts[1] / (word_counts[0] + word_counts[1]))

    partial_counts = labelled.mapInArrow(
        _count_entries, "entry string, toxic bigint, clean bigint"
    )
    totals = partial_counts.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates_df = store(
        totals.filter(log_odds_to_probability(log_odds) >= _MIN_WEIGHT).select("entry"),
        "candidates",
    )
    if (n_candidates := candidates_df.count()) > max_entries:
        raise ValueError(
            f"The labels point to {n_candidates} insults. Check them, or raise max_entries."
        )
    candidates = {*candidates_df.toArrow()["entry"].to_pylist(), *SEED_INSULTS}
    occurrences = store(
        _find_occurrences(labelled, pa.array(sorted(candidates))), "sightings"
    )

    is_holdout = col("variant") % _CALIBRATION_FOLDS == 0
    base_model = ToxicityModel(
        _estimate_weights(occurrences.filter(~is_holdout), log_odds)
    )
    holdout_scores = labelled.filter(is_holdout).select(
        "variant", "label", base_model.assess().alias("found")
    )
    max_weight = zeroifnull(array_max("found.clauses.weight")).alias("strongest")
    rows = holdout_scores.select(
        "variant", "label", "found.weight", max_weight, "found.n_tokens"
    ).distinct()
    rows = rows.orderBy("variant", "label").limit(max_labelled).toArrow()
    features = _build_features(
        *(rows[name].to_numpy() for name in ("weight", "strongest", "n_tokens"))
    )
    calibration = fit_logistic(
        features,
        rows["label"].to_numpy(),
        ridge=0.3,
        prior=np.array(base_model.calibration),
    )
    return ToxicityModel(
        _estimate_weights(occurrences, log_odds), tuple(calibration.tolist())
    )


@dataclass(frozen=True)
class _Scorer:
    """The grammar and an array-backed lexicon. The last of ``symbols`` and ``weights`` is for unknown words."""

    grammar: Grammar
    entries: pa.Array
    symbols: np.ndarray
    weights: np.ndarray
    calibration: tuple[float, float, float]

    def assess(self, texts: pa.Array) -> pa.Array:
        vocab, token_ids, offsets = _tokenize(texts)
        matches = _match_lexicon(vocab, self.entries)
        best_matches = matches[
            self.weights[matches].argmax(axis=0), np.arange(len(vocab))
        ][token_ids]
        symbols = self.symbols[best_matches]
        weights = self.weights[best_matches]
        clauses: list[list[Clause]] = [[] for _ in range(len(texts))]
        # Only parse texts with an insult or a harm verb, since the grammar cannot match an attack without one.
        for row in np.unique(
            owners(offsets)[(symbols == Symbol.INSULT) | (symbols == Symbol.HARM)]
        ):
            span = slice(offsets[row], offsets[row + 1])
            weighted_symbols = chain(
                zip(symbols[span].data, weights[span].data), [(Symbol.LINE, 1.0)]
            )
            clauses[row] = list(self.grammar.clauses(weighted_symbols))
        totals = np.array(
            [sum(clause.weight for clause in matched) for matched in clauses], float
        )
        max_weights = np.array(
            [
                max((clause.weight for clause in matched), default=0)
                for matched in clauses
            ],
            float,
        )
        scores = sigmoid(
            _build_features(totals, max_weights, np.diff(offsets))
            @ self.calibration[:2]
            + self.calibration[2]
        )
        columns = [scores, totals, np.diff(offsets), pa.array(clauses, _CLAUSES_TYPE)]
        return pa.StructArray.from_arrays(
            columns, ["score", "weight", "n_tokens", "clauses"]
        )


def _build_features(
    total_weights: np.ndarray, max_weights: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    """Build log weight and log length features.

    Length offsets incidental insults in long texts, so it is zeroed for texts with a targeted clause.
    """
    return np.column_stack(
        [
            np.log1p(total_weights),
            np.log1p(n_tokens / 200) * (max_weights < _TARGETED_CLAUSE_WEIGHT),
        ]
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of lower-case words and punctuation, each token's index in it, and per-text offsets."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _CHAR_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    follows_word_byte = np.concatenate([[False], byte_classes == 1])
    follows_word_byte[offsets] = False
    in_token = byte_classes > 0
    is_start = in_token & ((byte_classes == 2) | ~follows_word_byte[:-1])
    tokens = to_binary_array(
        data[in_token], np.append(np.flatnonzero(is_start[in_token]), in_token.sum())
    ).dictionary_encode()
    token_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
    return tokens.dictionary.cast(pa.string()), tokens.indices.to_numpy(), token_offsets


def _build_lookup_keys(words: pa.Array) -> list[pa.Array]:
    """Return ``words``, then one ``stem*`` array per stem length, with null where a word is no longer than the stem."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(pc.greater(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None)
        for n in _STEM_LENGTHS
    ]
    return [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def _match_lexicon(words: pa.Array, entries: pa.Array) -> np.ndarray:
    """Return the index in ``entries`` for each lookup key of each word, or ``len(entries)`` if there is no match."""
    return np.stack(
        [
            pc.index_in(keys, entries).fill_null(len(entries)).to_numpy()
            for keys in _build_lookup_keys(words)
        ]
    )


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=2 * _SLICE_BYTES):
        vocab, token_ids, offsets = _tokenize(batch["text"])
        labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
        n_clean, n_toxic = (
            np.bincount(token_ids[labels == label], minlength=len(vocab))
            for label in (0, 1)
        )
        columns = ["entry", "toxic", "clean"]
        counts = pa.concat_tables(
            pa.table([keys, n_toxic, n_clean], columns)
            for keys in _build_lookup_keys(vocab)
        )
        totals = (
            counts.drop_null()
            .group_by("entry", use_threads=False)
            .aggregate([("toxic", "sum"), ("clean", "sum")])
        )
        yield from totals.rename_columns(columns).to_batches()


def _find_occurrences(labelled: DataFrame, candidates: pa.Array) -> DataFrame:
    """Return one row per occurrence of a candidate entry, with its text variant, label, word and adjacent tokens."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            vocab, token_ids, offsets = _tokenize(batch["text"])
            for matches in _match_lexicon(vocab, candidates):
                positions = np.flatnonzero((matches < len(candidates))[token_ids])
                rows = np.searchsorted(offsets, positions, "right") - 1
                context = {
                    name: vocab.take(
                        token_ids[
                            np.clip(
                                positions + shift, offsets[rows], offsets[rows + 1] - 1
                            )
                        ]
                    )
                    for name, shift in (("before", -1), ("word", 0), ("after", 1))
                }
                doc_columns = {
                    name: batch[name].take(rows) for name in ("variant", "label")
                }
                yield pa.record_batch(
                    {"entry": candidates.take(matches[token_ids[positions]])}
                    | doc_columns
                    | context
                )

    schema = "entry string, variant bigint, label int, before string, word string, after string"
    return labelled.mapInArrow(scan_batches, schema)


def _insult_log_odds(toxic_fraction: float) -> Column:
    """Return the log-odds that an entry is an insult, given its ``toxic`` and ``clean`` occurrence counts.

    Assumes that ordinary words occur in clean documents at the base rate, and insults at a tenth of that rate.
    """
    prior = when(col("entry").isin(SEED_INSULTS), _SEED_LOG_ODDS).otherwise(
        _OTHER_LOG_ODDS
    )
    toxic_log_ratio = math.log((1 - (1 - toxic_fraction) / 10) / toxic_fraction)
    return prior + col("toxic") * toxic_log_ratio - col("clean") * math.log(10)


def _estimate_weights(occurrences: DataFrame, log_odds: Column) -> dict[str, float]:
    """Weight each entry by its probability of being an insult. Duplicate texts or passages count as one occurrence.

    Repeats within a text also count once, except that each word form counts if its stem occurs in multiple texts.
    """
    n_texts = count_distinct("variant")
    n_forms = count_distinct("word")
    n_deduped = least(n_texts, count_distinct("before", "word", "after"))
    n_independent = greatest(n_deduped, when(n_texts > 1, n_forms))
    label_counts = occurrences.groupBy("entry", "label").agg(
        n_independent.alias("n"), n_forms.alias("forms")
    )
    totals = label_counts.groupBy("entry").agg(
        F.sum(col("n") * col("label")).alias("toxic"),
        F.sum(col("n") * (1 - col("label"))).alias("clean"),
        F.sum(col("forms") * col("label")).alias("forms"),
    )
    purity = (col("toxic") + 1) / (col("toxic") + col("clean") + 1)
    is_eligible = ~col("entry").endswith("*") | (col("forms") >= _MIN_STEM_FORMS)
    learned = dict(
        totals.filter(is_eligible)
        .select("entry", log_odds_to_probability(log_odds) * purity)
        .collect()
    )
    weights = sorted((ToxicityModel().insults | learned).items())
    return {entry: weight for entry, weight in weights if weight >= _MIN_WEIGHT}
