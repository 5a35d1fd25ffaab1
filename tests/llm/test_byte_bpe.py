"""Test the SentencePiece model built from a rank file against tiktoken."""

import hashlib
import random
import struct

import pytest
import tiktoken

from docketry.llm.byte_bpe import Vocabulary, decode, encode
from docketry.llm.queries import token_round_trip
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, create_df, read_rows

SINGLE_BYTES = tuple(bytes([byte]) for byte in range(256))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file()


def expected_ids(vocabulary, texts):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        struct.pack(f"<{len(ids)}I", *ids)
        for ids in (encoding.encode_ordinary(text or "") for text in texts)
    ]


def assert_matches_tiktoken(spark, vocabulary, texts):
    rows_by_id = collect_by_id(
        encode(
            with_conflicting_columns(documents(spark, texts)),
            vocabulary,
            round_trip=True,
        )
    )
    for doc_id, packed_ids in enumerate(expected_ids(vocabulary, texts)):
        assert tuple(rows_by_id[doc_id]) == (
            doc_id,
            len(packed_ids) // 4,
            packed_ids,
            (texts[doc_id] or "").encode(),
        ), doc_id


def test_edge_case_texts_match_tiktoken(spark, vocabulary):
    rng = random.Random(0)
    alphabet = [
        *"ab e'stlrd019.!\n\r\t\x00\x0b\x1c\x1f\x85\xa0\u2003\u200b\u3000\ufeff▁éЖא中😀²",
        "  ",
        "'ll",
    ]
    texts = [
        None,
        "",
        " ",
        "<|endoftext|> <unk> <s>",
        "it's  we'LL\n\n x ",
        "a" * 20_000,
        generate_text(0, 120_000),
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)]
    texts.append(
        "".join(
            f"e{chr(code_point)}s {chr(code_point)}\n\n{chr(code_point)}1"
            for code_point in range(0x3100)
        )
    )
    assert_matches_tiktoken(spark, vocabulary, texts)


def test_merge_order_ties_and_unreachable_tokens_match_tiktoken(spark):
    small_vocabulary = Vocabulary(
        (*SINGLE_BYTES, b"bc", b"ab", b"aa", b"abc", b"xyz"), r"(\S)+|\s"
    )
    assert_matches_tiktoken(
        spark, small_vocabulary, ["abc abd aaa aaaaa xyz xyzw aabc"]
    )


def test_decodes_stored_token_ids(spark, vocabulary):
    encoded_df = encode(
        documents(spark, [(None, "héllo 😀"), (1, "x"), (1, "x")]), vocabulary
    )
    assert bag(decode(encoded_df, vocabulary)) == {
        (None, "héllo 😀".encode()): 1,
        (1, b"x"): 2,
    }
    assert bag(
        decode(
            create_df(spark, "doc_id int, token_ids binary", [(2, None)]), vocabulary
        )
    ) == {(2, b""): 1}


def test_empty_input(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).isEmpty()


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary(SINGLE_BYTES[1:])


def test_sample_corpus(spark, data_dir, vocabulary):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }
    assert bag(token_round_trip(spark, data_dir)) == {
        (
            doc_id,
            len(packed_ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (packed_ids, text.encode())),
        ): 1
        for (doc_id, text), packed_ids in zip(
            texts.items(), expected_ids(vocabulary, texts.values())
        )
    }
