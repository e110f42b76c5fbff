"""Exact corpus term counts, computed by shuffling term digests instead of strings.

A *term* is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Each task
pre-aggregates its own texts, and the counts are shuffled as rows of five numbers keyed by a 64-bit
digest. Strings are materialised late: once the frequent digests are known, a second scan finds the
minimum and maximum term for each. If the two differ, the digest has a hash collision. Only the
colliding terms are recounted, each as a separate *variant* of the digest, so the result is exact
regardless of collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.llm.arrays import (
    batch_ranges,
    byte_view,
    lists,
    run_bounds,
    to_struct_array,
)
from holdbook.llm.memory import reclaim_memory
from holdbook.llm.words import build_translation_table, split_words
from holdbook.operators.joins import broadcast_if_small, fits_broadcast
from holdbook.session import materialize

DIGEST_BITS = 64
TERM_KEY = ["digest", "variant"]

_BATCH_BYTES = 2**23
_ALPHABET = build_translation_table()
_TERM_COUNTS_SCHEMA = (
    "term binary, uses array<struct<group_no int, count bigint, documents bigint>>"
)


class Terms(NamedTuple):
    """Frequent terms, keyed by ``digest`` and ``variant``.

    ``uses`` has one row per ``lang_no`` and term, with the ``groups`` containing the term, the
    per-group ``counts`` and their ``total``. ``spellings`` maps each key to its ``term`` string.
    """

    uses: DataFrame
    spellings: DataFrame


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reclaim_memory()
    for batch in batches:
        for start, end in batch_ranges(byte_view(batch["text"])[1], _BATCH_BYTES):
            yield batch.slice(start, end - start)


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        terms = split_words(batch["text"], _ALPHABET).spelled
        yield pa.record_batch({"term": terms.dictionary.cast(pa.binary())})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct terms with their term and document frequencies per group."""
    for batch in _split_batches(batches):
        terms, _, _, bounds = split_words(batch["text"], _ALPHABET)
        groups = batch["group_no"].to_numpy()
        group_order = np.argsort(groups)
        # Sort by term, then by document in group order, so that every count is a run length.
        keys = terms.indices.to_numpy().astype(np.int64) << 32
        keys |= np.repeat(np.argsort(group_order), np.diff(bounds))
        keys.sort()
        doc_bounds = run_bounds(keys)
        keys = keys[doc_bounds[:-1]]
        term_ids = keys >> 32
        group_ids = groups[group_order][keys & 0xFFFFFFFF]
        group_bounds = run_bounds(term_ids << 32 | group_ids)
        group_counts = to_struct_array(
            group_no=group_ids[group_bounds[:-1]],
            count=np.diff(doc_bounds[group_bounds]),
            documents=np.diff(group_bounds),
        )
        counts_by_term = lists(group_counts, run_bounds(term_ids[group_bounds[:-1]]))
        yield pa.record_batch(
            {"term": terms.dictionary.cast(pa.binary()), "uses": counts_by_term}
        )


def _filter_frequent_terms(
    counts_df: DataFrame, languages: DataFrame, min_documents: int
) -> DataFrame:
    """Aggregate term counts per language and keep terms in at least ``min_documents`` documents.

    Counts are summed per group first, so even a very common term collects only one entry per group.
    """
    per_group_df = (
        counts_df.select(*TERM_KEY, F.inline("uses"))
        .groupBy(*TERM_KEY, "group_no")
        .agg(F.expr("sum(count) AS count"), F.expr("sum(documents) AS documents"))
    )
    per_term_df = (
        per_group_df.join(languages, "group_no")
        .groupBy("lang_no", *TERM_KEY)
        .agg(
            F.expr("collect_list(struct(group_no, count)) AS uses"),
            F.expr("sum(count) AS total"),
            F.expr("sum(documents) AS documents"),
        )
    )
    frequent_df = per_term_df.filter(F.col("documents") >= min_documents)
    columns = (
        "lang_no",
        *TERM_KEY,
        "uses.group_no AS groups",
        "uses.count AS counts",
        "total",
    )
    return materialize(frequent_df.selectExpr(*columns))


def find_frequent_terms(
    texts: DataFrame,
    languages: DataFrame,
    min_documents: int,
    digest_bits: int = DIGEST_BITS,
) -> Terms:
    """Return per-group counts of terms found in at least ``min_documents`` texts of a language.

    ``texts`` must have ``group_no`` and binary ``text`` columns, and ``languages`` maps each
    ``group_no`` to its ``lang_no``. The texts are scanned twice, and a third time only if a
    frequent digest has a hash collision.
    """
    digest = F.shiftrightunsigned(F.xxhash64("term"), DIGEST_BITS - digest_bits)
    counts_df = texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA).withColumn(
        "digest", digest
    )
    # Collisions only inflate counts, so filtering by digest never drops a frequent term.
    frequent_df = _filter_frequent_terms(
        counts_df.withColumn("variant", F.lit(0)), languages, min_documents
    )

    terms_df = texts.select("text").mapInArrow(_distinct_terms, "term binary")
    terms_df = terms_df.withColumn("digest", digest)
    digests_df = frequent_df.select("digest")
    agg_exprs = F.expr("min(term) AS term"), F.expr(
        "min(term) <> max(term) AS collides"
    )
    if fits_broadcast(digests_df):
        terms_df = terms_df.join(F.broadcast(digests_df), "digest", "left_semi")
        digest_terms_df = materialize(terms_df.groupBy("digest").agg(*agg_exprs))
    else:
        digest_terms_df = materialize(
            terms_df.groupBy("digest")
            .agg(*agg_exprs)
            .join(digests_df, "digest", "semi")
        )
    term_lookup_df = digest_terms_df.filter("NOT collides").selectExpr(
        "digest", "0 AS variant", "term"
    )
    collisions_df = digest_terms_df.filter("collides").select("digest")
    if collisions_df.isEmpty():
        return Terms(frequent_df, term_lookup_df)

    collisions_df = broadcast_if_small(collisions_df)
    recounted_df = materialize(counts_df.join(collisions_df, "digest", "left_semi"))
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("term"))
    variants_df = (
        recounted_df.select("digest", "term").distinct().withColumn("variant", variant)
    )
    resolved_df = _filter_frequent_terms(
        recounted_df.join(variants_df, ["digest", "term"]), languages, min_documents
    )
    collision_free_df = frequent_df.join(collisions_df, "digest", "left_anti")
    return Terms(
        collision_free_df.unionByName(resolved_df),
        term_lookup_df.unionByName(variants_df),
    )
