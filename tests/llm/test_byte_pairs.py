"""Tests for byte-level BPE, using the regex and tiktoken libraries as references."""

from __future__ import annotations

import sys
from collections import Counter
from functools import cache
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdbook.llm import pair_merging
from holdbook.llm.arrays import to_binary_array, byte_view
from holdbook.llm.byte_pairs import (
    TOKEN_DTYPE,
    RankedVocabulary,
    decode_token_ids,
    encode_batches,
    with_token_ids,
)
from holdbook.llm.jobs import ENCODING_RANKS
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def vocabulary() -> RankedVocabulary:
    return RankedVocabulary.load(ENCODING_RANKS)


@cache
def library(own: RankedVocabulary | None = None) -> tiktoken.Encoding:
    ranks = (own or vocabulary()).ranks
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, TOKEN_DTYPE).tolist()


def split(texts: list[str], block_bytes: int = 2**18) -> list[str]:
    data, offsets = byte_view(pa.array(texts, pa.string()))
    starts = vocabulary().splitter.piece_starts(data, offsets, block_bytes)
    pieces = to_binary_array(data, np.concatenate([*starts, [len(data)]]))
    return [piece.decode() for piece in pieces.to_pylist()]


def assert_matches_reference_encoding(texts: list[str], own=None, **options) -> None:
    batches = encode_batches(
        own or vocabulary(), iter([pa.array(texts, pa.string())]), **options
    )
    actual = [
        unpack_token_ids(ids)
        for batch in batches
        for ids in batch.field("ids").to_pylist()
    ]
    assert actual == [library(own).encode_ordinary(text) for text in texts]


def test_pretokenizer_matches_regex_on_all_short_character_class_sequences():
    texts = [
        "".join(chars) for n in range(6) for chars in product("!' \n1xsrel", repeat=n)
    ]
    assert split(texts) == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(deadline=None)
@given(st.lists(st.text("'' \t\xa0\x1c\x85stmdrvelS5½é東😀́")), st.integers(1, 9))
def test_pretokenizer_state_persists_across_blocks_and_resets_between_texts(
    texts, block_bytes
):
    expected = [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert split(texts, block_bytes) == expected


@pytest.mark.parametrize(
    ("pattern", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")]
)
def test_unicode_character_classes_match_tiktoken(pattern, member):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    class_filter = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=SINGLE_BYTE_RANKS, special_tokens={}
    )
    pieces = split([member + character for character in characters])
    assert "".join(piece[1:] for piece in pieces) == class_filter.decode(
        class_filter.encode_ordinary(characters)
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text()))
def test_token_ids_match_tiktoken_for_arbitrary_text(texts):
    assert_matches_reference_encoding(texts)


@pytest.mark.parametrize("longest", [1, 128], ids=["by heap", "in step"])
def test_merges_follow_arbitrary_ranks_and_break_ties_leftmost(monkeypatch, longest):
    monkeypatch.setattr(pair_merging, "_LONGEST_IN_STEP", longest)
    rng = Random(2)
    tokens = [
        bytes(letters) for n in range(2, 6) for letters in product(b"ab", repeat=n)
    ]
    ranks = {token: rank for rank, token in enumerate(rng.sample(tokens, 35), 300)}
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(2_000)]
    assert_matches_reference_encoding(
        texts, RankedVocabulary(SINGLE_BYTE_RANKS | ranks)
    )


@pytest.mark.parametrize("stretch", [1, 3, 16])
def test_chunked_merge_matches_tiktoken_for_arbitrary_ranks(monkeypatch, stretch):
    monkeypatch.setattr(pair_merging, "_OVERLAP_TOKENS", 1)
    rng = Random(stretch)
    tokens = [
        bytes(letters) for n in range(2, 6) for letters in product(b"ab", repeat=n)
    ]
    ranks = {token: rank for rank, token in enumerate(rng.sample(tokens, 45), 300)}
    custom_vocab = RankedVocabulary(SINGLE_BYTE_RANKS | ranks)
    for text in ("".join(rng.choices("aab", k=60)) for _ in range(60)):
        actual = custom_vocab.merges.merge_long(
            text.encode(), custom_vocab.ranks, stretch
        )
        assert actual.tolist() == library(custom_vocab).encode_ordinary(text)


@pytest.mark.parametrize("size", [200, 201])
def test_last_byte_of_piece_can_change_all_preceding_tokens(size):
    # Later pairs have lower ranks, so the piece is merged from right to left.
    piece = bytes(range(size))
    ranks = SINGLE_BYTE_RANKS | {piece[i : i + 2]: 1_000 - i for i in range(size - 1)}
    pair_ids = [ranks[piece[i : i + 2]] for i in range(size % 2, size, 2)]
    actual = pair_merging.MergeTable(ranks).merge_long(piece, ranks, stretch=25)
    assert actual.tolist() == [*piece[: size % 2], *pair_ids]


def test_encodes_long_texts_and_long_pieces_with_small_cache(monkeypatch):
    monkeypatch.setattr(pair_merging, "_CACHED_PIECES", 50)
    rng = Random(3)
    cjk_text = "".join(rng.choices("東京大学の人は", k=100_000))
    repetitive_texts = ["a" * 300_001, " " * 5_000 + "x", "=" * 9_000, "12" * 4_000]
    texts = [generate_prose(rng, 150_000), "", cjk_text, *repetitive_texts, "the end"]
    assert_matches_reference_encoding(texts, batch_bytes=2**16)


def test_rows_are_encoded_once_and_round_trip(spark):
    texts = [
        None,
        "",
        "It's <|endoftext|> 東京  \r\n",
        *["twice"] * 2,
        generate_prose(Random(4), 50_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "n_tokens"
    )
    result_df = with_token_ids(docs, vocabulary()).withColumn(
        "decoded", decode_token_ids(vocabulary())
    )
    rows = result_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        ids = library().encode_ordinary(row.text or "")
        offsets = accumulate(map(len, library().decode_tokens_bytes(ids)), initial=0)
        assert (unpack_token_ids(row.ids), unpack_token_ids(row.offsets)) == (
            ids,
            list(offsets)[:-1],
        )
        assert (row.n_tokens, row.decoded) == (len(ids), (row.text or "").encode())
        assert row["odd.`name`"] == "mine"
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("[encode(") == 1
    assert with_token_ids(documents(spark, []), vocabulary()).collect() == []


def test_handles_invalid_utf8_and_malformed_token_ids(spark):
    # The bytes are deliberately invalid UTF-8.
    text_df = spark.sql("SELECT string(X'61FF62') AS text")
    decoded = decode_token_ids(vocabulary()).cast("string")
    assert with_token_ids(text_df, vocabulary()).select(decoded).first()[0] == "a�b"
    packed_a = np.array([vocabulary().ranks[b"a"]], TOKEN_DTYPE).tobytes()
    cases = {None: "", packed_a + b"\1": "a", b"\xff" * 4 + packed_a: "�a"}
    ids_df = spark.createDataFrame([(ids,) for ids in cases], "ids binary").coalesce(1)
    assert dict(ids_df.select(F.col("ids"), decoded).collect()) == cases


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        RankedVocabulary({b"a": 0})
