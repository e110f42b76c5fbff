"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most ``2r`` bits if and only if some *variant* is within ``r`` bits
of both. Each distinct fingerprint therefore emits every variant in its Hamming ball, the variants
are shuffled, and fingerprints that share one are paired. The search is exact and bucket sizes are
not capped.

A ball of radius two has 2,081 variants, too many to shuffle as individual rows. Variants are
instead partitioned by bit prefix: all variants of a fingerprint with the same prefix are shuffled
as a single *partial variant* row, which the receiving task expands.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdbook.functions.columns import lookup_by_index
from holdbook.llm.arrays import run_bounds
from holdbook.llm.components import connected_components
from holdbook.llm.frames import text_bytes
from holdbook.llm.memory import reclaim_memory
from holdbook.operators.joins import KeySet, lookup_join
from holdbook.operators.rows import union_by_name
from holdbook.session import materialize

SEED = 42
_BITS = 64
_SPLIT_BITS = 8
_SIEVE_BITS = 22
_CHUNK_BYTES = 2**18
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def _shingles(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Yield the word shingles of a text, one chunk at a time."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        end = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES).start()
        words += text[start:end].lower().split()
        start = end
        if len(words) >= size:
            yield list(map(b" ".join, zip(*(words[shift:] for shift in range(size)))))
            words, has_full_shingle = words[len(words) - size + 1 :], True
    if words and not has_full_shingle:
        yield [b" ".join(words)]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        shingle_count += len(shingles)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def fingerprint(column: str = "text", shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text column as a bigint.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    words is joined with spaces and hashed with XXH64, once per occurrence. A fingerprint bit is
    set if it is set in more than half of the hashes. A text with fewer words forms a single
    shingle. Null texts and texts with no words have a fingerprint of zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        reclaim_memory()
        return pa.array(
            (_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(text_bytes(column))


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, flips) for flips in range(radius + 1))


def _hamming_ball(bits: range, radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` of the given ``bits`` set."""
    subsets = (
        subset for flips in range(radius + 1) for subset in combinations(bits, flips)
    )
    masks = [sum(1 << bit for bit in subset) for subset in subsets]
    return np.array(masks, np.uint64).view(np.int64)


def _expand_variants(variants_df: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode each partial variant over all flips of ``bits`` within its remaining radius.

    Each row represents all variants of ``fingerprint`` that match ``variant`` on the bits
    expanded so far. Those bits form its ``prefix``.
    """
    balls = (
        ", ".join(f"{mask}L" for mask in _hamming_ball(bits, r))
        for r in range(radius, -1, -1)
    )
    masks_by_distance = "array(" + ", ".join(f"array({masks})" for masks in balls) + ")"
    return (
        variants_df.selectExpr(
            "*",
            f"explode({masks_by_distance}[bit_count(fingerprint ^ variant)]) AS mask",
        )
        .selectExpr("fingerprint", "variant ^ mask AS variant")
        .withColumn("prefix", F.shiftrightunsigned("variant", bits.start))
    )


def _find_collisions(bucket: pa.Table, balls: list[np.ndarray]) -> pa.Table:
    """Expand one prefix's partial variants and pair the fingerprints that share a variant."""
    fingerprints = bucket["fingerprint"].to_numpy()
    partial_variants = bucket["variant"].to_numpy()
    distances = np.bitwise_count((fingerprints ^ partial_variants).view(np.uint64))
    rows_by_distance = [
        np.flatnonzero(distances == flips).astype(np.int32)
        for flips in range(len(balls))
    ]
    variants = np.concatenate(
        [
            (partial_variants[rows, None] ^ ball).ravel()
            for rows, ball in zip(rows_by_distance, balls)
        ]
    )
    source_rows = np.concatenate(
        [np.repeat(rows, len(ball)) for rows, ball in zip(rows_by_distance, balls)]
    )

    # Sorting values is several times faster than argsort, so argsort only the few candidates
    # whose low bits match a duplicated variant.
    sorted_variants = np.sort(variants)
    low_mask = 2**_SIEVE_BITS - 1
    duplicate_filter = np.zeros(low_mask + 1, bool)
    duplicate_filter[
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]] & low_mask
    ] = True
    candidates = np.flatnonzero(
        duplicate_filter[np.bitwise_and(variants, low_mask, out=sorted_variants)]
    )
    candidates = candidates[np.argsort(variants[candidates])]

    distinct, fingerprint_ids = np.unique(fingerprints, return_inverse=True)
    candidate_ids = fingerprint_ids[source_rows[candidates]]
    bounds = run_bounds(variants[candidates])
    min_ids = np.repeat(
        np.minimum.reduceat(candidate_ids, bounds[:-1]), np.diff(bounds)
    )
    pairs = np.unique(
        (min_ids * len(distinct) + candidate_ids)[candidate_ids != min_ids]
    )
    left, right = np.divmod(pairs, len(distinct))
    return pa.table({"left": distinct[left], "right": distinct[right]})


def _link_by_prefix(variants_df: DataFrame, suffix_bits: int, radius: int) -> DataFrame:
    balls = [_hamming_ball(range(suffix_bits), r) for r in range(radius, -1, -1)]
    return variants_df.groupBy("prefix").applyInArrow(
        lambda group: _find_collisions(group, balls), "left bigint, right bigint"
    )


def find_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = 4, variants_per_task: int = 3_000_000
) -> DataFrame:
    """Return fingerprint pairs ``left`` < ``right`` within Hamming distance ``max_distance``.

    Fingerprints that share a variant are paired only with the smallest of them, so any two within
    the distance are either paired directly or both paired with a third. ``max_distance`` must be
    even. Skewed prefixes with more than ``variants_per_task`` variants, such as those from a large
    cluster of near-duplicates, are split on additional bits until they fit the limit.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("balls meet in the middle only at an even distance")
    radius = max_distance // 2
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    estimated_tasks = (
        distinct_df.count() * _hamming_ball_size(_BITS, radius) / variants_per_task
    )
    step = max(1, math.ceil(math.log2(1 + 1.5 * estimated_tasks)))

    variants_df, suffix_bits, pair_dfs = (
        distinct_df.withColumn("variant", F.col("fingerprint")),
        _BITS,
        [],
    )
    while True:
        bits = range(max(0, suffix_bits - step), suffix_bits)
        variants_df, suffix_bits, step = (
            _expand_variants(variants_df, bits, radius),
            bits.start,
            _SPLIT_BITS,
        )
        ball_sizes = (_hamming_ball_size(suffix_bits, r) for r in range(radius, -1, -1))
        variant_count = F.sum(
            lookup_by_index(ball_sizes, F.expr("bit_count(fingerprint ^ variant)"))
        ).alias("load")
        skewed_df = materialize(
            variants_df.groupBy("prefix")
            .agg(variant_count)
            .filter(F.col("load") > variants_per_task)
        )
        if not suffix_bits or skewed_df.isEmpty():
            pair_dfs.append(_link_by_prefix(variants_df, suffix_bits, radius))
            break
        skewed_keys = KeySet(skewed_df, ["prefix"])
        pair_dfs.append(
            _link_by_prefix(skewed_keys.outside(variants_df), suffix_bits, radius)
        )
        variants_df = materialize(skewed_keys.inside(variants_df))
    return (
        union_by_name(pair_dfs)
        .distinct()
        .filter(f"bit_count(`left` ^ `right`) <= {max_distance}")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``root`` for each input row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``max_distance``. ``component_id`` is its minimum ``doc_id`` and ``root`` its minimum
    fingerprint. Null texts and texts with no words are grouped like any others. Duplicate rows are
    preserved, ``component_id`` is null only if every ID in the group is null, and other columns
    are ignored. Texts are never truncated, and empty input produces an empty result.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    roots_df = connected_components(
        find_fingerprint_pairs(fingerprints_df, max_distance)
    )
    with_root_df = lookup_join(
        fingerprints_df, roots_df.toDF("fingerprint", "root"), ["fingerprint"]
    )
    with_root_df = with_root_df.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids_df = with_root_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    groups_df = lookup_join(with_root_df, component_ids_df, ["root"])
    return groups_df.select("doc_id", "fingerprint", "component_id", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept. Ties, including groups whose IDs are all null,
    are broken by the smallest fingerprint. Texts are not shuffled as long as the IDs of the
    dropped rows are small enough to broadcast.
    """
    groups_df = materialize(
        find_near_duplicate_groups(docs, shingle_words, max_distance)
    )
    duplicate_ids_df = materialize(
        groups_df.groupBy("doc_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("bool_or(doc_id <=> component_id) AS leads"),
        )
        .filter("n_rows > 1 OR NOT leads")
    )
    rows_df = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated_df = (
        KeySet(duplicate_ids_df, ["doc_id"]).outside(rows_df).select("row.*")
    )
    if duplicate_ids_df.filter("leads").isEmpty():
        return deduplicated_df

    # A non-unique doc_id does not identify the row to keep, so also match on the text's fingerprint.
    ambiguous_ids = KeySet(duplicate_ids_df.filter("leads"), ["doc_id"])
    canonical_df = (
        ambiguous_ids.inside(groups_df.filter("doc_id <=> component_id"))
        .groupBy("doc_id", "root")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    keys = ["doc_id", "fingerprint"]
    candidates_df = ambiguous_ids.inside(rows_df).withColumn(
        "fingerprint", fingerprint("row.text", shingle_words)
    )
    return deduplicated_df.union(
        KeySet(canonical_df, keys)
        .inside(candidates_df)
        .dropDuplicates(keys)
        .select("row.*")
    )
