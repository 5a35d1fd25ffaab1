"""Score documents with a hidden Markov language model trained on the corpus.

Tokens are ASCII-lowercased words, plus one end token per document. Every token seen at least twice in
training gets its own emissions, with no limit on vocabulary size or token length. Singletons are used
to model out-of-vocabulary words: they share one symbol, within which each has weight two and the
unknown token weight one. The vocabulary and emissions grow with the corpus, so they are kept in tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from docketry.llm.arrays import (
    from_bytes,
    invert_permutation,
    lists,
    slices,
    split_words,
    compress_uint32,
    to_bytes,
)
from docketry.llm.baum_welch import (
    Sequences,
    ShardedHMM,
    baum_welch,
    assign_symbol,
    unpack_block,
)
from docketry.llm.columns import doc_id, text_or_empty
from docketry.llm.frames import freeing_shuffle_files, store
from docketry.llm.hidden_markov import HiddenMarkov
from docketry.operators.keyed import lookup_join
from docketry.runtime import scratch, new_work_dir
from docketry.sources.bucketed import read_bucketed, write_bucketed

# Words are never empty, so the empty string is safe to use as the end-of-document token.
END = ""
RARE_SYMBOL = 0
BLOCK_TOKENS = 1 << 22

_SLICE_BYTES = 1 << 22
# Fixed cost per document, in tokens, which bounds the number of documents in a block.
_DOCUMENT_OVERHEAD = 32
_VOCABULARY_SCHEMA = "token string, count bigint, symbol bigint"
_TEXTS_SCHEMA = "doc_ids array<bigint>, lengths binary, sequence binary"
_TOKENIZED_SCHEMA = f"{_TEXTS_SCHEMA}, tokens array<string>, counts array<bigint>"
_BLOCKS_SCHEMA = (
    f"block bigint, {_TEXTS_SCHEMA}, symbols binary, ranks binary, sums binary"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained hidden Markov language model.

    Attributes:
        vocabulary: The ``count`` and the ``symbol`` of every training ``token``.
        n_tokens: The number of training tokens.
        n_distinct: The number of distinct training tokens.
        n_rare: The number of training tokens that occur only once.
        chain: The hidden Markov model over the symbols.
        training: The training documents, materialized as symbol sequences.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    n_rare: int
    chain: ShardedHMM
    training: Sequences


def train_language_model(
    docs: DataFrame, n_states: int = 14, n_passes: int = 8, seed: int = 0
) -> LanguageModel:
    """Build a vocabulary from ``docs``, then run ``n_passes`` of Baum-Welch over the full text of every document.

    Null text is treated as empty and yields only the end token. Duplicate rows each count, and tokens of equal
    frequency are treated the same. Other columns are ignored. With empty input, every token is out of vocabulary.
    """
    if n_states < 1:
        raise ValueError("n_states must be at least 1.")
    spark = docs.sparkSession
    is_repeated = col("count") > 1
    vocabulary_dir = new_work_dir(spark, "vocabulary")
    blocks_dir = new_work_dir(spark, "blocks")
    with scratch(spark), freeing_shuffle_files(spark):
        tokenized = _tokenize_documents(docs)
        block_counts = tokenized.select(
            inline(arrays_zip("tokens", "counts")).alias("token", "count")
        )
        counts = store(
            block_counts.groupBy("token").agg(F.sum("count").alias("count")), "counts"
        )
        n_tokens, n_distinct, n_rare = (
            counts.agg(F.sum("count"), count("*"), count_if(~is_repeated))
            .fillna(0)
            .first()
        )
        repeated_tokens = counts.filter(is_repeated).withColumn(
            "symbol", assign_symbol("token", n_distinct - n_rare)
        )
        repeated_tokens.union(
            counts.filter(~is_repeated).withColumn("symbol", lit(RARE_SYMBOL))
        ).write.parquet(vocabulary_dir)
        vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(vocabulary_dir)
        blocks = _encode_blocks(
            tokenized, vocabulary.filter(is_repeated), blocks_dir, unlisted_count=1
        )

    # The prior follows the add-one smoothed unigram model, scaled to an average of one pseudocount per symbol.
    scale = (n_distinct - n_rare + 1) / (n_tokens + n_distinct + 1)
    priors = vocabulary.filter(is_repeated).select(
        "symbol", xxhash64("token"), (col("count") + 1) * scale
    )
    priors = priors.union(
        spark.range(1).select(lit(RARE_SYMBOL), lit(0), lit((2 * n_rare + 1) * scale))
    )
    sequences = Sequences(blocks)
    hmm = baum_welch(
        sequences, priors.toDF("symbol", "key", "prior"), n_states, n_passes, seed
    )
    return LanguageModel(vocabulary, n_tokens, n_distinct, n_rare, hmm, sequences)


def encode_documents(docs: DataFrame, vocabulary: DataFrame) -> Sequences:
    """Encode the full text of each document as vocabulary symbols and materialize the sequences."""
    blocks_dir = new_work_dir(docs.sparkSession, "blocks")
    with scratch(docs.sparkSession), freeing_shuffle_files(docs.sparkSession):
        blocks = _encode_blocks(_tokenize_documents(docs), vocabulary, blocks_dir)
    return Sequences(blocks)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the full, untruncated text. ``base_score`` is the same under
    the add-one smoothed unigram model, and ``n_known`` counts the tokens seen in training. Null or empty
    text is scored as just the end token. IDs are passed through, so they may be null or duplicated. Other
    columns are ignored, and empty input gives an empty result.
    """
    return _score_sequences(encode_documents(docs, model.vocabulary), model)


def score_training_documents(model: LanguageModel) -> DataFrame:
    """Score the training documents as :func:`score_documents` would, reusing their encoded sequences."""
    return _score_sequences(model.training, model)


def _score_sequences(sequences: Sequences, model: LanguageModel) -> DataFrame:
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    log_rare_total = math.log10(2 * model.n_rare + 1)

    def score_block(block: dict, hmm: HiddenMarkov) -> pa.Table:
        sequence, offsets = unpack_block(block)
        n_tokens, (log_counts, n_unknown, n_singletons) = np.diff(offsets), from_bytes(
            block["sums"]
        )
        hmm_float64 = HiddenMarkov(hmm.start, hmm.moves, hmm.emissions.astype(float))
        rare_log_probs = (
            n_singletons * math.log10(2) - (n_unknown + n_singletons) * log_rare_total
        )
        return pa.table(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_tokens": n_tokens,
                "n_known": n_tokens - n_unknown.astype(np.int64),
                "base_score": log_counts - n_tokens * log_total,
                "score": hmm_float64.log10_likelihoods(sequence, offsets)
                + rare_log_probs,
            }
        )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return sequences.apply(model.chain, score_block, schema)


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into blocks, each dictionary-encoded against its own list of distinct tokens."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, block_size = [], 0
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            words, offsets = split_words(batch["text"])
            buffer.append((batch["doc_id"].to_pylist(), np.diff(offsets), words))
            block_size += len(words) + len(batch) * _DOCUMENT_OVERHEAD
            if block_size >= BLOCK_TOKENS:
                yield _build_tokenized_block(*zip(*buffer))
                buffer, block_size = [], 0
        if buffer:
            yield _build_tokenized_block(*zip(*buffer))

    blocks = docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize, _TOKENIZED_SCHEMA
    )
    return store(blocks.withColumn("block", monotonically_increasing_id()), "tokens")


def _build_tokenized_block(
    doc_ids: tuple[list], n_words: tuple[np.ndarray], words: tuple[pa.Array]
) -> pa.RecordBatch:
    words = pa.concat_arrays(words).dictionary_encode()
    n_words = np.concatenate(n_words)
    tokens = pa.concat_arrays([words.dictionary, pa.array([END])])
    sequence = np.insert(words.indices.to_numpy(), np.cumsum(n_words), len(tokens) - 1)
    list_offsets = np.array([0, len(tokens)])
    return pa.record_batch(
        {
            "doc_ids": pa.array(
                [[id_ for batch_ids in doc_ids for id_ in batch_ids]],
                pa.list_(pa.int64()),
            ),
            "lengths": [to_bytes(n_words + 1)],
            "sequence": [compress_uint32(sequence)],
            "tokens": lists(tokens, list_offsets),
            "counts": lists(np.bincount(sequence), list_offsets),
        }
    )


def _encode_blocks(
    tokenized: DataFrame, vocabulary: DataFrame, path: str, unlisted_count: int = 0
) -> DataFrame:
    """Join each block's distinct tokens to the vocabulary and write the symbol-encoded blocks to ``path``."""

    def encode_group(block: pa.Table, matches: pa.Table) -> pa.Table:
        return _encode_block(block, matches, unlisted_count)

    tokens = tokenized.select(
        col("block").alias("asker"), posexplode("tokens").alias("place", "token")
    )
    matches = (
        lookup_join(tokens, vocabulary, ["token"], "inner")
        .drop("token")
        .groupBy("asker")
    )
    blocks = (
        tokenized.drop("tokens", "counts")
        .groupBy("block")
        .cogroup(matches)
        .applyInArrow(encode_group, _BLOCKS_SCHEMA)
    )
    write_bucketed(blocks, "block", max(tokenized.count(), 1), path)
    return read_bucketed(tokenized.sparkSession, path, _BLOCKS_SCHEMA, "block")


def _encode_block(block: pa.Table, matches: pa.Table, unlisted_count: int) -> pa.Table:
    """Encode one block's tokens as symbols.

    Also compute the per-document sums that need the original tokens: log counts, unknown tokens and singletons.
    """
    sequence, offsets = unpack_block(
        block.select(["sequence", "lengths"]).to_pylist()[0]
    )
    sequence, token_indices = sequence.astype(np.intp), matches["place"].to_numpy()
    frequencies = np.bincount(sequence)
    symbols = np.full(len(frequencies), RARE_SYMBOL)
    counts = np.full(len(frequencies), unlisted_count)
    symbols[token_indices], counts[token_indices] = (
        matches["symbol"].to_numpy(),
        matches["count"].to_numpy(),
    )
    token_stats = [np.log10(counts + 1), counts == 0, counts == 1]
    sums = [
        np.add.reduceat(stat.take(sequence), offsets[:-1], dtype=float)
        for stat in token_stats
    ]
    symbols, symbol_indices = np.unique(symbols, return_inverse=True)
    ranks = invert_permutation(
        np.argsort(-np.bincount(symbol_indices, frequencies), kind="stable")
    )
    packed = {
        "sequence": [compress_uint32(ranks.take(symbol_indices).take(sequence))],
        "symbols": [to_bytes(symbols)],
        "ranks": [compress_uint32(ranks)],
        "sums": [to_bytes(np.stack(sums))],
    }
    return pa.table(
        {name: block[name] for name in ("block", "doc_ids", "lengths")} | packed
    )
