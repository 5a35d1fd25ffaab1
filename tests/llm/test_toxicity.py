"""Tests for grammar-based toxicity scoring and supervised training. The abusive sentences are synthetic."""

import random
import zlib

import pytest

from docketry.llm import queries
from docketry.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, create_df, read_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_clauses_are_scored_by_grammar_rules(spark):
    expected = {
        "An idiot.": 1.0,
        "You are an IDIOT": 2.0,
        "You’re a complete idiot!": 2.5,
        "I am an idiot.": 0.5,
        "You are not an idiot.": 0.2,
        "You aren't stupid, but really you are a jerk.": 2.2,
        "It is not. Idiot.": 1.0,
        "Thank you. An idiot.": 1.0,
        "The witness said you are an idiot.": 0.5,
        "The sign: “Go away. You idiot.” You idiot.": 2.5,
        "I will kill you.": 4.0,
        "I will never hurt you.": 0.4,
        "Kill the old process before you go.": 0.0,
        "You know the idiom.": 0.0,
    }
    rows_by_id = collect_by_id(
        score_toxicity(documents(spark, list(expected)), ToxicityModel())
    )
    assert {
        text: rows_by_id[doc_id].weight for doc_id, text in enumerate(expected)
    } == pytest.approx(expected)
    assert [tuple(clause) for clause in rows_by_id[7].clauses] == [(3, 5, 1.0)]
    assert rows_by_id[1].score > 0.5 > 0.3 > rows_by_id[8].score > rows_by_id[4].score


def reference_clause_weight(words):
    """Compute a clause's weight by scanning backward from each word. Shares no code with the transducers."""

    def last_index_before(pos, *targets):
        return max((i for i in range(pos) if words[i] in targets), default=-99)

    def is_threat(pos):
        verb_pos = last_index_before(pos, "kill")
        return (
            words[pos] == "you"
            and pos - verb_pos <= 3
            and not {",", "will", "you"} & set(words[verb_pos:pos])
        )

    def has_intent(verb_pos):
        cue_pos = last_index_before(verb_pos, "will", "kill")
        in_scope = verb_pos - cue_pos <= 3 and not any(
            map(is_threat, range(cue_pos, verb_pos))
        )
        return in_scope and (words[cue_pos] == "will" or has_intent(cue_pos))

    def is_negated(pos):
        cue_pos = last_index_before(pos, "not", "no")
        if pos - cue_pos > 4 or "," in words[cue_pos:pos]:
            return False
        return (
            words[cue_pos] == "not"
            or words[cue_pos + 1] not in ("you", "i")
            or is_threat(cue_pos + 1)
        )

    def is_quoted_or_reported(pos):
        if (verb_pos := last_index_before(pos, "said")) < 0:
            return words[:pos].count('"') % 2 == 1
        return is_quoted_or_reported(verb_pos) or [
            word for word in words[:verb_pos] if word != "just"
        ][-1:] != ["i"]

    total = 0
    for pos, word in enumerate(words):
        weight = (word == "idiot") * (
            1.25 if last_index_before(pos, "utter") == pos - 1 else 1
        )
        if is_threat(pos):
            weight = 2 if has_intent(last_index_before(pos, "kill")) else 0.5
        total += weight * 0.1 ** is_negated(pos) * 0.25 ** is_quoted_or_reported(pos)
    return total * (2 if "you" in words else 0.5 if {"i", "my"} & set(words) else 1)


def test_random_clause_weights_match_reference(spark):
    rng = random.Random(0)
    words = 'idiot idiot utter kill kill will you you i my just not no said " , thing'.split()
    clauses = [rng.choices(words, k=rng.randint(1, 12)) for _ in range(20_000)]
    rows_by_id = collect_by_id(
        score_toxicity(
            documents(spark, [" ".join(clause) for clause in clauses]), ToxicityModel()
        )
    )
    assert [
        clause
        for n, clause in enumerate(clauses)
        if abs(rows_by_id[n].weight - reference_clause_weight(clause)) > 1e-9
    ][:3] == []


def test_drops_document_with_score_equal_to_threshold(spark):
    docs = documents(spark, ["An idiot."])
    model = ToxicityModel(calibration=(0.0, 0.0, 0.0))
    assert [
        drop_toxic(docs, model, threshold).count() for threshold in (0.5, 0.5000001)
    ] == [0, 1]


def test_edge_case_rows(spark):
    long_text = generate_text(0, 400_000)
    clean_rows = [
        (None, None),
        (1, ""),
        (2, "\n\n"),
        (3, long_text),
        (4, "fine"),
        (4, "fine"),
        (5, "You idi"),
        (6, "ot"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*clean_rows, (7, f"{long_text}. I will kill you")], partitions=1
        )
    )
    filtered_df = drop_toxic(docs, ToxicityModel())
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(bag(filtered_df, "doc_id", "text").elements(), key=str) == sorted(
        clean_rows, key=str
    )


def test_training_learns_stems_but_ignores_words_from_near_duplicates(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 80, 300) + " scum" for seed in range(400)]
    toxic = [
        f"{generate_text(-seed, 40, 300)} grumb{rng.choice('aeio')} {generate_text(seed, 9)} grumbly"
        for seed in range(500, 540)
    ]
    toxic += [
        edited(generate_text(0, 60, 300), seed, 1) + " one harmless thing grumba grumbo"
        for seed in range(12)
    ]
    labels = [
        (doc_id, int(doc_id >= len(texts))) for doc_id in range(len(texts + toxic))
    ] + [(0, None), (None, 1)]
    model = train_toxicity(
        with_conflicting_columns(documents(spark, texts + toxic)),
        with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels)),
    )
    assert not {"harmless", "scum"} & set(model.insults)
    rows_by_id = collect_by_id(
        score_toxicity(
            documents(spark, ["w1 grumbus w2 Grumbax", "w1 harmless w2 harmless scum"]),
            model,
        )
    )
    assert rows_by_id[0].score > 0.5 > 0.1 > rows_by_id[1].score


def test_empty_input_and_no_labels(spark):
    model = train_toxicity(documents(spark, []), create_df(spark, LABEL_SCHEMA, []))
    assert model == ToxicityModel()
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_flags_explicit_abuse_and_meets_held_out_precision_and_recall(
    spark, large_data_dir, monkeypatch
):
    models = []
    monkeypatch.setattr(
        queries,
        "train_toxicity",
        lambda *args: models.append(train_toxicity(*args)) or models[0],
    )
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, large_data_dir))
    abuse = [
        "You idiot!",
        "No, you idiot!",
        "No you idiot",
        "No, I will kill you.",
        "I told you, you are an idiot.",
    ]
    abuse += [
        "You idiot😀",
        "You ❤️idiot。",
        "He is an idiot.",
        "She is an idiot.",
        f"I will kill you. {generate_text(0, 9000)}",
    ]
    harmless = [
        "You are not an idiot.",
        "You are no idiot.",
        "I will never hurt you.",
        'A witness said "you idiot".',
    ]
    scores = collect_by_id(
        score_toxicity(documents(spark, abuse + harmless), models[0])
    )
    assert [
        text
        for doc_id, text in enumerate(abuse + harmless)
        if scores[doc_id].score >= 0.3
    ] == abuse

    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        row
        for row in read_rows(large_data_dir, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in held_out if rows_by_id[row["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) >= 0.93 * max(len(toxic_ids), len(flagged_ids))
