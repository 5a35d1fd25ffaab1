"""Test the hidden Markov model against sums over all state paths, and the counts against a naive reference."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from docketry.llm.arrays import (
    from_bytes,
    counts_to_offsets,
    compress_floats,
    decompress_floats,
)
from docketry.llm.baum_welch import reestimate_model
from docketry.llm.hidden_markov import HiddenMarkov
from docketry.llm.language_model import (
    encode_documents,
    score_documents,
    train_language_model,
)
from docketry.llm.queries import language_model_scores
from docketry.runtime import IterationCheckpointer
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, read_rows

SEQUENCES = [[2], [0, 1, 3, 3, 0], [1, 1], [3, 0, 2, 1, 1, 2]]


@pytest.fixture
def chain():
    rng = np.random.default_rng(0)
    return HiddenMarkov(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def enumerate_path_probabilities(chain, symbols):
    for states in product(range(len(chain.start)), repeat=len(symbols)):
        transition_prob = math.prod(
            chain.moves[transition] for transition in pairwise(states)
        )
        yield states, chain.start[states[0]] * transition_prob * chain.emissions[
            symbols, states
        ].prod()


def flat(sequences):
    return np.concatenate(sequences), counts_to_offsets(
        [len(symbols) for symbols in sequences]
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def assert_base_scores(scores_by_id, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in texts.items():
        row, token_counts = scores_by_id[doc_id], [
            counts[token] for token in tokens(text)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
            rel=1e-9,
        )
        assert -math.inf < row.score < 0


def test_forward_algorithm_matches_path_enumeration(chain):
    expected = [
        math.log10(
            sum(prob for _, prob in enumerate_path_probabilities(chain, symbols))
        )
        for symbols in SEQUENCES
    ]
    assert chain.log10_likelihoods(*flat(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_path_enumeration(chain):
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        path_probs = dict(enumerate_path_probabilities(chain, symbols))
        total = sum(path_probs.values())
        for states, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in states[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (row_indices, states + states), prob / total)
    assert chain.expected_counts(*flat(SEQUENCES)) == pytest.approx(expected, abs=1e-4)


def reference_forward_backward(chain, symbols):
    """Return the expected counts and log10 likelihood of one sequence using a sequential forward-backward pass."""
    n_states = len(chain.start)
    alphas = []
    scales = []
    for symbol in symbols:
        joint = (alphas[-1] @ chain.moves if alphas else chain.start) * chain.emissions[
            symbol
        ]
        alphas.append(joint / joint.sum())
        scales.append(joint.sum())
    counts = np.zeros((1 + n_states + len(chain.emissions), n_states))
    beta = np.ones(n_states)
    for step in reversed(range(len(symbols))):
        counts[1 + n_states + symbols[step]] += alphas[step] * beta
        if step:
            weighted_beta = chain.emissions[symbols[step]] * beta / scales[step]
            counts[1 : 1 + n_states] += (
                np.outer(alphas[step - 1], weighted_beta) * chain.moves
            )
            beta = chain.moves @ weighted_beta
    counts[0] = alphas[0] * beta
    return counts, np.log10(scales).sum()


def collect_model(chain, symbols):
    """Collect a sharded model into local arrays, with emission rows in the order of ``symbols``."""
    shards = {row.shard: from_bytes(row.matrix) for row in chain.emissions.collect()}
    emission_rows = [shards[symbol >> 32][symbol % 2**32] for symbol in symbols]
    return HiddenMarkov(
        chain.start, chain.moves, np.array(emission_rows) / chain.totals
    )


@pytest.mark.parametrize("stay", [0.0, 0.99999])
def test_long_sequences_match_reference_forward_backward(chain, stay):
    chain = HiddenMarkov(
        chain.start,
        stay * np.eye(3) + (1 - stay) * chain.moves,
        0.02 * chain.emissions + 0.245,
    )
    lengths = [1, 400, 1000, 1024, 2048, 2049, 3072, 8192, 8193, 8448, 30_001, 7]
    sequences = [
        np.random.default_rng(length).integers(4, size=length) for length in lengths
    ]
    counts, likelihoods = zip(
        *(reference_forward_backward(chain, symbols) for symbols in sequences)
    )
    assert chain.expected_counts(*flat(sequences)) == pytest.approx(
        sum(counts), rel=1e-9
    )
    assert chain.log10_likelihoods(*flat(sequences)) == pytest.approx(
        likelihoods, rel=1e-12
    )


def test_counts_every_symbol_in_long_sequence(chain):
    symbols = np.random.default_rng(0).integers(4, size=300_001)
    assert chain.expected_counts(*flat([symbols]))[4:].sum(axis=1) == pytest.approx(
        np.bincount(symbols), rel=1e-4
    )


@pytest.mark.parametrize("unlikely", [1e-2, 1e-5, 1e-12])
def test_float32_is_numerically_stable_for_unlikely_observations(unlikely):
    near_identity = np.full((3, 3), unlikely) + (1 - 3 * unlikely) * np.eye(3)
    sequences = [
        np.random.default_rng(length).integers(3, size=length)
        for length in (1, 2, 9, 500, 9000)
    ]
    float64_model, float32_model = (
        HiddenMarkov(np.ones(3) / 3, near_identity, near_identity.astype(dtype))
        for dtype in (float, np.float32)
    )
    counts, likelihoods = zip(
        *(reference_forward_backward(float64_model, symbols) for symbols in sequences)
    )
    assert float32_model.expected_counts(*flat(sequences)) == pytest.approx(
        sum(counts), rel=1e-3, abs=1e-4
    )
    assert float32_model.log10_likelihoods(*flat(sequences)) == pytest.approx(
        likelihoods, rel=1e-5
    )


def test_float32_counts_stay_accurate_for_symbol_spanning_many_grids(
    chain, monkeypatch
):
    monkeypatch.setattr("docketry.llm.hidden_markov._GRID_BYTES", 1 << 22)
    float32_model = HiddenMarkov(
        chain.start, chain.moves, chain.emissions.astype(np.float32)
    )
    sequence = np.zeros(500, int)
    expected = 4000 * reference_forward_backward(chain, sequence)[0]
    assert float32_model.expected_counts(*flat([sequence] * 4000)) == pytest.approx(
        expected, rel=1e-4
    )


def test_float_compression_is_lossless():
    bits = np.random.default_rng(0).integers(2**32, size=(500, 7), dtype=np.uint32)
    assert np.array_equal(
        decompress_floats(pa.scalar(compress_floats(bits.view(np.float32))), 7).view(
            np.uint32
        ),
        bits,
    )


def test_distributed_baum_welch_iteration_matches_reference(spark, monkeypatch):
    monkeypatch.setattr("docketry.llm.baum_welch.SHARD_SYMBOLS", 100)
    monkeypatch.setattr("docketry.llm.baum_welch.LOT_ROWS", 20)
    texts = [
        generate_text(seed, length, 300)
        for seed, length in enumerate([0, 5, 200, 300, 1000, 1200, 2500])
    ]
    docs_df = documents(spark, texts, partitions=7)
    model = train_language_model(docs_df, n_states=6, n_passes=0)
    symbol_by_token = {
        row.token.encode(): row.symbol for row in model.vocabulary.collect()
    }
    symbols = sorted(set(symbol_by_token.values()))
    sequences = [
        np.searchsorted(symbols, [symbol_by_token[token] for token in tokens(text)])
        for text in texts
    ]
    counts = sum(
        reference_forward_backward(collect_model(model.chain, symbols), sequence)[0]
        for sequence in sequences
    )
    prior_counts = np.bincount(np.concatenate(sequences)) + 1
    prior_counts[0] += model.n_rare
    start = counts[0] + 1
    transitions = counts[1:4] + 1
    emissions = counts[4:] + (prior_counts / prior_counts.mean())[:, None]

    blocks = encode_documents(docs_df, model.vocabulary)
    actual = collect_model(
        reestimate_model(blocks, model.chain, IterationCheckpointer("emissions")),
        symbols,
    )
    assert blocks.n_lots > 1 and model.chain.emissions.count() > 1
    assert actual.start == pytest.approx(start / start.sum(), rel=1e-4)
    assert actual.moves == pytest.approx(
        transitions / transitions.sum(axis=1)[:, None], rel=1e-4
    )
    assert actual.emissions == pytest.approx(
        emissions / emissions.sum(axis=0), rel=1e-4
    )


def test_each_repeated_word_has_distinct_emissions(spark):
    words = [f"w{index}" for index in range(70_000)] + ["x" * 500]
    model = train_language_model(
        documents(spark, [" ".join(words)] * 2), n_states=6, n_passes=1
    )
    symbols = [row.symbol for row in model.vocabulary.filter("token != ''").collect()]
    assert (
        len(np.unique(collect_model(model.chain, symbols).emissions, axis=0))
        == len(set(symbols))
        == len(words)
    )


def test_model_learns_word_order(spark):
    model = train_language_model(
        documents(spark, ["a b " * 40] * 30 + ["c d " * 40] * 30), n_states=4
    )
    scores_by_id = collect_by_id(
        score_documents(documents(spark, ["a b a b c d c d", "a c b d a c b d"]), model)
    )
    assert scores_by_id[0].base_score == pytest.approx(scores_by_id[1].base_score)
    assert scores_by_id[0].score > scores_by_id[1].score + 3


def test_edge_case_rows_and_rare_or_unknown_words(spark):
    training_texts = [
        None,
        "",
        "The THE the\x0bÉ é",
        "a\u00a0b </s>",
        "x" * 500,
        "x" * 500,
        generate_text(0, 30_000, 300),
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, training_texts)), n_passes=2
    )
    texts = [*training_texts, "never seen", " \n"]
    scores_by_id = collect_by_id(
        score_documents(with_conflicting_columns(documents(spark, texts)), model)
    )
    assert_base_scores(scores_by_id, dict(enumerate(texts)), training_texts)
    duplicate_scores_df = score_documents(
        documents(spark, [(None, texts[2]), (None, texts[2])]), model
    )
    assert [row.score for row in duplicate_scores_df.collect()] == pytest.approx(
        [scores_by_id[2].score] * 2
    )
    assert score_documents(documents(spark, []), model).isEmpty()

    # The probabilities of all one-word texts sum to the probability of any word followed by end-of-sequence.
    words = [row.token for row in model.vocabulary.collect() if row.token] + ["unknown"]
    probs = [
        10**row.score
        for row in score_documents(documents(spark, words), model).collect()
    ]
    [eos_probs] = collect_model(
        model.chain, [model.vocabulary.filter("token = ''").first().symbol]
    ).emissions
    assert sum(probs) == pytest.approx(
        model.chain.start * (1 - eos_probs) @ model.chain.moves @ eos_probs
    )


def test_training_does_not_broadcast_model(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    train_language_model(documents(spark, ["a a"]), n_passes=1)


def test_empty_training_set(spark):
    scores_df = score_documents(
        documents(spark, ["a b"]),
        train_language_model(documents(spark, []), n_passes=1),
    )
    assert bag(scores_df, "n_tokens", "n_known", "base_score") == {(3, 0, 0.0): 1}


def test_sample_corpus(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    scores_by_id = collect_by_id(language_model_scores(spark, data_dir))
    assert {
        doc_id for doc_id, row in scores_by_id.items() if row.held_out
    } == held_out_ids
    assert {row.train_tokens for row in scores_by_id.values()} == {
        sum(len(tokens(text)) for text in training_texts)
    }
    assert_base_scores(scores_by_id, texts, training_texts)
    assert sum(
        scores_by_id[doc_id].score > scores_by_id[doc_id].base_score
        for doc_id in held_out_ids
    ) > 0.9 * len(held_out_ids)
