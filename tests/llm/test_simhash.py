"""Tests for SimHash near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from holdbook.llm.components import connected_components
from holdbook.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_pairs,
    find_near_duplicate_groups,
)
from tests.llm.corpora import documents, generate_prose, table, with_conflicting_columns


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]


def test_groups_match_all_pairs_reference(spark):
    rng = Random(5)
    texts = [generate_prose(rng, 400) for _ in range(6)]
    texts += [
        f"{text} {generate_prose(rng, n)}" for text in texts for n in (0, 1, 2, 5, 9)
    ]
    texts += [None, "", " \t\n", "One", "one", "É b c", "é b c", "a\u00a0b\x0bc d e"]
    texts += [texts[0].upper(), generate_prose(rng, 45_000), "x" * 300_000 + " y"]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, "other text"),
        (None, texts[1]),
        (None, "alone"),
    ]

    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    group_ids = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        group_ids.setdefault(roots[fp], doc_id)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "root")
    )
    assert len(group_ids) < len(set(fingerprints))
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        (doc_id, fp, group_ids[roots[fp]], roots[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(("limit", "variants_per_task"), [(4, 20_000), (2, 10**6)])
def test_fingerprint_pairs_yield_same_components_as_all_pairs(
    spark, limit, variants_per_task
):
    rng = Random(limit)

    def flip_bits(fp: int, count: int) -> int:
        return to_signed_int64(
            fp ^ sum(1 << bit for bit in rng.sample(range(64), count))
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    fingerprints = {
        flip_bits(centre, count)
        for centre in centres
        for count in (0, limit, limit + 1)
    }
    fingerprints |= {flip_bits(centres[2], rng.randint(1, 5)) for _ in range(150)}
    fingerprints_df = table(
        spark, [(fp,) for fp in [*fingerprints, 0, None]], fingerprint=pa.int64()
    )
    edges = list(
        map(
            tuple,
            find_fingerprint_pairs(fingerprints_df, limit, variants_per_task).collect(),
        )
    )
    expected = find_near_duplicate_pairs(fingerprints, limit)
    assert len(set(edges)) == len(edges) and set(edges) <= set(expected)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_connected_components_are_independent_of_edge_partitioning(spark):
    rng = Random(9)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(150)
    ]
    components_df = connected_components(
        table(spark, edges * 2, a=pa.int64(), b=pa.int64()), 250
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (
        generate_prose(Random(seed), 300) for seed in range(4)
    )
    expected = [(1, text_a), (1, text_b), (4, None), (6, text_c), (None, text_d)]
    duplicates = [
        (1, text_a),
        (2, text_a),
        (3, text_b.replace(" ", "\n")),
        (5, ""),
        (None, text_c),
        (None, text_d),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, duplicates + expected), "fingerprint", "row", "leads"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_odd_max_distance(spark):
    with pytest.raises(ValueError, match="even"):
        find_fingerprint_pairs(table(spark, [], fingerprint=pa.int64()), 3)
