"""Test the source audit against a Python reference, including hash collisions and many sources."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from holdbook.llm import divergence, term_digests
from holdbook.llm.divergence import SCALE, smoothed_frequency, source_divergence
from holdbook.operators import joins
from tests.llm.corpora import generate_prose, table, with_conflicting_columns

TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def reference_audit(rows: list[tuple], min_documents: int = 10) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = TERM_PATTERN.findall(text.encode().lower())
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smooth_counts(counts: Counter, vocabulary: list[bytes]) -> list[int]:
        divisor = sum(counts[term] + 2 for term in vocabulary)
        return [1 + SCALE * (counts[term] + 2) // divisor for term in vocabulary]

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    audit = []
    for lang, source_counts in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        lang_freqs = smooth_counts(sum(source_counts.values(), Counter()), vocabulary)
        source_freqs = {
            source: smooth_counts(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, freqs in source_freqs.items():
            pairs = [
                (-sum(map(term_divergence, freqs, source_freqs[s])), s.encode())
                for s in source_freqs
                if s != source
            ]
            observed = (
                row
                for row in zip(vocabulary, freqs, lang_freqs)
                if source_counts[source][row[0]]
            )
            terms = [(-term_divergence(p, q), term) for term, p, q in observed if p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                for rank, (value, item) in enumerate(items, 1):
                    audit.append((lang, source, part, item.decode(), -value, rank))
    return sorted(audit)


def make_corpus_df(spark, rows: list[tuple]):
    return table(spark, rows, lang=pa.string(), source=pa.string(), text=pa.string())


def collect_audit(docs_df, **options) -> list[tuple]:
    return sorted(map(tuple, source_divergence(docs_df, **options).collect()))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(5)
    sources = ["hot"] * 4 + ["a", "B", "é", "～", "😀", "", None]
    tied_terms = " ".join(f"tie{letter}" for letter in "zyxwvutsrqé～😀")
    groups = [(rng.choice(["en", None]), rng.choice(sources)) for _ in range(300)]
    return [
        *((*group, generate_prose(rng, 60)) for group in groups),
        *[("en", "tied", tied_terms + " ÉCLAIR Éclair2go")] * 12,
        *[("en", "silent", None), ("en", "mute", "12 ... 34"), ("en", "mute", "")],
        *[("rare", "a", "one"), ("rare", "b", "two")],
        *[("alone", "a", "same words")] * 10,
        ("en", "book", generate_prose(rng, 100_000)),
    ]


def test_audit_matches_reference(spark, rows):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows), "group_no", "digest", "item", "value", "rank"
    )
    actual = collect_audit(docs_df)
    assert actual == reference_audit(rows)
    assert ("rare", "a", "pair", "b", 0, 1) in actual


def test_resolves_digest_collisions(spark, rows):
    actual = collect_audit(make_corpus_df(spark, rows), min_documents=3, digest_bits=13)
    assert actual == reference_audit(rows, min_documents=3)


def test_audit_matches_reference_with_small_tiles_and_no_broadcast(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(divergence, "TERMS_PER_TILE", 20)
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 3)
    monkeypatch.setattr(term_digests, "_BATCH_BYTES", 2_000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert collect_audit(make_corpus_df(spark, rows), digest_bits=3) == reference_audit(
        rows
    )


def test_handles_input_without_rows_or_terms(spark):
    assert collect_audit(make_corpus_df(spark, [])) == []
    empty_docs = [(None, None, None), (None, "a", "")]
    assert (
        collect_audit(make_corpus_df(spark, empty_docs))
        == reference_audit(empty_docs)
        != []
    )


@pytest.mark.parametrize(
    "count", [0, 2**63 // SCALE - 3, 2**63 // SCALE - 1, 10**15 + 7]
)
def test_smoothed_frequency_is_exact_for_any_count(spark, count):
    counts_df = spark.sql(
        f"SELECT {count}L AS count, {3 * count + 1}L AS total, 7L AS n_terms"
    )
    actual = counts_df.select(smoothed_frequency("count", "total", 2)).first()[0]
    assert actual == 1 + SCALE * (count + 2) // (3 * count + 15)
