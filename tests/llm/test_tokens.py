"""Tests for token counts and sequence packing against the libraries' full-text encoding."""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdbook.llm.packing import ID_DTYPE, assemble_sequences, pack_documents
from holdbook.llm.token_counts import with_token_counts
from holdbook.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!:'sStΣ1é東▁\0",
    "\u00a0",
    "\u2003",
    "\u0301",
    "\x85",
    "\x1c",
    "the",
    "  ",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "</s>",
    "🙂",
    *"íªß²жʰ",
    *"。，！はカー한\u3099",
]


def make_reference_encoder(vocabulary: Vocabulary):
    if vocabulary.suffix == ".model":
        return SentencePieceProcessor(model_proto=vocabulary.content).encode
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoders(name: str):
    return Encoder(Vocabulary.load(name), batch_bytes=24), make_reference_encoder(
        Vocabulary.load(name)
    )


def make_edge_case_rows():
    rng = Random(8)
    texts = [generate_prose(rng, num_words) for num_words in (1, 3, 40, 200, 20_000)]
    texts += [
        None,
        "",
        " ",
        "x" * 3_000,
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=500)),
    ]
    return [*enumerate(texts), (2, texts[2]), (None, "no id")]


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_encode = encoders(name)
    expected = [reference_encode(text or "") for text in texts]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.boundaries
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == [token for tokens in expected for token in tokens]


def test_text_is_not_split_without_safe_boundaries():
    config = json.loads(Vocabulary.load(BYTES).content)
    config["pre_tokenizer"]["use_regex"] = False
    vocabulary = Vocabulary(".json", json.dumps(config).encode())
    text = "a.  b\n\nc's"
    encoder = Encoder(vocabulary, batch_bytes=4)
    assert encoder.boundaries is None
    assert encoder.encode(pa.array([text, ""]))[0].tolist() == make_reference_encoder(
        vocabulary
    )(text)


def test_invalid_utf8_is_encoded_as_replacement_characters():
    encoder, reference_encode = encoders(BYTES)
    assert encoder.encode(pa.array([b"a \xff b"]))[0].tolist() == reference_encode(
        "a \ufffd b"
    )
    # Deliberately split a multi-byte character across two texts.
    utf8_bytes = "東。".encode()
    ids, _ = encoder.encode(pa.array([utf8_bytes[:1], utf8_bytes[1:]]))
    assert ids.tolist() == reference_encode("\ufffd") + reference_encode(
        "\ufffd\ufffd。"
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_long_text_without_spaces_is_tokenized_per_clause(name, monkeypatch):
    rng = Random(9)
    cjk_chars = [*map(chr, range(0x4E00, 0x5200)), *"はのカナ한"]
    clauses = (
        "".join(rng.choices(cjk_chars, k=rng.randrange(1, 20))) for _ in range(5_000)
    )
    text = "".join(clause + rng.choice("。、，！？") for clause in clauses)
    encoder = Encoder(Vocabulary.load(name), batch_bytes=10_000)
    seen_chunks = []
    encode_chunks = encoder._library.pieces
    monkeypatch.setattr(
        encoder._library,
        "pieces",
        lambda chunks: seen_chunks.extend(chunks) or encode_chunks(chunks),
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == encoders(name)[1](text)
    assert max(map(len, seen_chunks)) <= 20


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_adds_token_count_to_every_row(spark, name):
    rows = make_edge_case_rows()
    reference_encode = encoders(name)[1]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_tokens")
    counts_df = with_token_counts(docs_df, Vocabulary.load(name), batch_bytes=10_000)
    assert counts_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.n_tokens) for row in counts_df.collect()
    ) == Counter((doc_id, len(reference_encode(text or ""))) for doc_id, text in rows)


def test_packing_fills_sequences_and_round_trips_documents(spark):
    rows = make_edge_case_rows()
    reference_encode = encoders(BYTES)[1]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "part", "offset"
    ).repartition(16, "doc_id")
    segments_df = pack_documents(docs_df, Vocabulary.load(BYTES), end_id=1, length=64)
    sequences = sorted(assemble_sequences(segments_df, pad_id=7, length=64).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {64}

    unpacked = []
    for sequence in sequences:
        ids, position = np.frombuffer(sequence.ids, ID_DTYPE).tolist(), 0
        for offset, length, doc_id, start in sequence.boundaries:
            if start == 0:
                unpacked.append((doc_id, []))
            assert (offset, doc_id, start) == (
                position,
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(ids[offset : offset + length])
            position += length
        assert ids[position:] == [7] * (64 - sequence.n_tokens)
    assert Counter((doc_id, *ids) for doc_id, ids in unpacked) == Counter(
        (doc_id, *reference_encode(text or ""), 1) for doc_id, text in rows
    )


def test_empty_input_returns_no_counts_or_segments(spark):
    assert (
        with_token_counts(documents(spark, []), Vocabulary.load(WORDS)).collect() == []
    )
    assert (
        pack_documents(documents(spark, []), Vocabulary.load(BYTES), 1).collect() == []
    )
