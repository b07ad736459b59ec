"""Tests that BPE encoding matches tiktoken and round-trips exactly."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bankmart.llm import bpe, pre_tokens, queries
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

EDGE_CASE_CHARACTERS = (
    "aab e'st  \n\r\x1c\x85\xa0\N{ZERO WIDTH SPACE}\N{IDEOGRAPHIC SPACE}1"
)
ALL_UNICODE_CHARACTERS = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return queries.load_standard_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return build_tiktoken_encoding(ranks).encode_ordinary


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(EDGE_CASE_CHARACTERS)
            | st.characters(exclude_categories=["Cs", "Cn"])
        )
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, expected_ids, texts
):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_when_merge_creates_lower_rank_pair(seed):
    rng = random.Random(seed)
    tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)}
    tokens = sorted(tokens) + [bytes([byte]) for byte in range(256)]
    ranks = dict(zip(tokens, rng.sample(range(5_000), len(tokens))))
    texts = ["".join(rng.choices("aabc", k=rng.randint(1, 90))) for _ in range(100)]
    expected = list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert bpe.Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    (matches,) = pre_tokens.split(
        pa.array([ALL_UNICODE_CHARACTERS]), pattern
    ).to_pylist()
    assert not set(matches) ^ set(
        reference.decode(reference.encode_ordinary(ALL_UNICODE_CHARACTERS))
    )


def test_run_based_split_matches_regex_split():
    rng = random.Random(0)
    fragments = [
        *EDGE_CASE_CHARACTERS,
        *"'''  lrv.",
        *pre_tokens.CONTRACTIONS,
        "é",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(50_000)]
    texts = pa.array([*texts, ALL_UNICODE_CHARACTERS])
    regex_matches = pre_tokens.split(texts, f"(?:{pre_tokens.SPLIT_PATTERN})")
    assert pre_tokens.split(texts).cast(regex_matches.type).equals(regex_matches)


def test_newer_unicode_letters_and_digits_are_encoded_as_symbols(
    tokenizer, expected_ids
):
    texts = ["a\u088f's 1\U00011de0'll \U000323b0't", "it's plain"]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_full_cache_does_not_affect_encoding(expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 30)
    tokenizer = queries.load_standard_tokenizer()
    for text in (generate_text(seed, 200, vocabulary=100) for seed in range(5)):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, expected_ids):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "twice",
        "twice",
        "a" * 50_001,
        generate_text(1, 3_000).replace(" ", ""),
        " " * 9_999,
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    rows = (
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert bpe.encode(docs_df.limit(0), tokenizer).count() == 0


def test_unknown_ids_decode_to_null(spark, tokenizer):
    tokens_df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([64, None],), ([-1],), ([10**6],), ([64],)],
    )
    assert [row.decoded for row in bpe.decode(tokens_df, tokenizer).collect()] == [
        None,
        None,
        None,
        None,
        b"a",
    ]


def test_sample_documents_match_tiktoken_and_round_trip(spark, data_dir, expected_ids):
    def build_expected_row(doc: dict) -> tuple:
        token_ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc["text"])
        )
        return doc["doc_id"], len(token_ids), *digests

    assert to_multiset(queries.token_round_trip(spark, data_dir)) == to_multiset(
        map(build_expected_row, read_sample_rows(data_dir, "documents"))
    )
