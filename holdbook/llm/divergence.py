"""Measure term-distribution divergence between corpus sources and find their distinctive terms.

A *group* is the set of documents with the same language and source. A language's vocabulary is the
V terms that meet a minimum document frequency. For each group, and for the language as a whole, a
vocabulary term has the smoothed relative frequency::

    p = 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))

where N is the total term count of that group or language. A term with frequencies p and q
contributes ``floor((p - q)^2 / (p + q))``, and the sum over all terms is the triangular
discrimination (Topsøe, 2000), which is closely related to the Jensen-Shannon divergence. All
arithmetic is on integers, so the result does not depend on summation order.

Terms are represented as digests throughout; see :mod:`~holdbook.llm.term_digests`. Their text is
joined only to the rows that are still candidates for the output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdbook.llm.frames import text_bytes
from holdbook.llm.term_digests import DIGEST_BITS, TERM_KEY, find_frequent_terms
from holdbook.operators.joins import broadcast_if_small, lookup_join, with_group_totals
from holdbook.operators.ranking import with_row_number
from holdbook.operators.rows import block_filter_pushdown
from holdbook.session import materialize

SCALE = 10**9

# Sources are compared in tiles, each covering about TERMS_PER_TILE terms and two blocks of
# SOURCES_PER_BLOCK sources.
TERMS_PER_TILE = 2**14
SOURCES_PER_BLOCK = 32

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang_no", "slice_no", "low_block", "high_block"]


def smoothed_frequency(count: str, total: str, smoothing: int) -> Column:
    """Return the smoothed relative frequency of ``count`` in ``total``, over ``n_terms`` terms.

    Decimal arithmetic is used only for counts that would overflow a bigint when scaled.
    """
    smoothed = f"({count} + {smoothing})"
    divisor = f"({total} + {smoothing} * n_terms)"
    as_long = f"{smoothed} * {SCALE}L"
    as_decimal = f"CAST({smoothed} AS decimal(20)) * {SCALE}"
    fits_long = f"{smoothed} < {2**63 // SCALE}"
    return F.expr(
        f"1 + if({fits_long}, {as_long} DIV greatest({divisor}, 1), {as_decimal} DIV {divisor})"
    )


def _divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_tile(key: tuple, rows: pa.Table) -> pa.Table:
    """Compute twice a tile's contribution to the divergence of each source pair, in both orders.

    Term counts are sparse, and a term missing from both sources always contributes the same
    *baseline*. So only the terms present in a source are compared, each adding its excess over the
    baseline. A term present in both sources is visited twice, and a term in only one is doubled.
    """
    _, slice_no, low_block, high_block = (part.as_py() for part in key)
    is_source = rows["digest"].is_null()
    sources = rows.filter(is_source).sort_by("group_no")
    term_rows = rows.drop("n_terms").drop_null()
    groups, unseen_freqs, blocks = (
        sources[name].to_numpy() for name in ("group_no", "p", "block")
    )
    source_idx = np.searchsorted(groups, term_rows["group_no"])
    freqs = term_rows["p"].to_numpy()
    digest_idx = np.unique(term_rows["digest"], return_inverse=True)[1]
    term_idx = np.unique(
        digest_idx << 32 | term_rows["variant"].to_numpy(), return_inverse=True
    )[1]
    freq_matrix = np.zeros((term_idx.max(initial=0) + 1, len(groups)), np.int64)
    freq_matrix[term_idx, source_idx] = freqs

    baselines = _divergence_term(unseen_freqs[:, None], unseen_freqs)
    doubled = baselines * sources["n_terms"][0].as_py() * (slice_no == 0)
    for source, baseline in enumerate(baselines):
        row_idx = np.flatnonzero(source_idx == source)
        other_freqs = freq_matrix[term_idx[row_idx]]
        excess = (
            _divergence_term(
                freqs[row_idx, None], np.where(other_freqs, other_freqs, unseen_freqs)
            )
            - baseline
        )
        doubled[source] += np.where(other_freqs, excess, 2 * excess).sum(axis=0)
    pairing_keys = groups if low_block == high_block else blocks
    left, right = np.nonzero(pairing_keys[:, None] != pairing_keys)
    pair_totals = (doubled + doubled.T)[left, right]
    return pa.table(
        {"group_no": groups[left], "other_no": groups[right], "doubled": pair_totals}
    )


def _pairwise_divergence(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the divergence of each pair of groups in a language, summed over bounded tiles."""
    block = f"int((group_no - lang_no) DIV {SOURCES_PER_BLOCK})"
    n_slices = f"greatest(ceil(n_terms / {TERMS_PER_TILE}), 1)"
    group_cols = ("lang_no", "group_no", "n_sources", f"{block} AS block")
    term_rows = shares.selectExpr(
        *group_cols, f"pmod(digest, {n_slices}) AS slice_no", "p", *TERM_KEY
    )
    # Each tile also gets one row per source, holding its smoothed frequency for unseen terms.
    all_slices = f"explode(sequence(0, {n_slices} - 1)) AS slice_no"
    source_rows = groups.selectExpr(*group_cols, all_slices, "unseen AS p", "n_terms")
    partner_blocks = F.expr(
        f"explode(sequence(0, int((n_sources - 1) DIV {SOURCES_PER_BLOCK})))"
    )
    block_pair = (
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )
    return (
        term_rows.unionByName(source_rows, allowMissingColumns=True)
        .filter("n_sources > 1")
        .withColumn("partner", partner_blocks)
        .selectExpr("* EXCEPT (partner, n_sources)", *block_pair)
        .groupBy(_TILE_KEYS)
        .applyInArrow(_compare_tile, "group_no int, other_no int, doubled bigint")
        .groupBy("group_no", "other_no")
        .agg(F.expr("sum(doubled) DIV 2 AS value"))
    )


def _with_rank(rows: DataFrame, *tie_breakers: str) -> DataFrame:
    window = Window.partitionBy("group_no").orderBy(F.desc("value"), *tie_breakers)
    return rows.withColumn("rank", F.row_number().over(window))


def _top_terms(shares: DataFrame, term_texts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most overrepresented terms of each group.

    For both rankings, Spark keeps only each task's top rows. Ties are broken by term text, so the
    text is also looked up for every term tied at a group's cutoff.
    """
    score = "(p - q) * (p - q) DIV (p + q) AS value"
    overrepresented = shares.filter("p > q").selectExpr("group_no", *TERM_KEY, score)
    top_scores = _with_rank(overrepresented.drop(*TERM_KEY)).filter(
        F.col("rank") <= top_n
    )
    cutoffs = materialize(
        top_scores.groupBy("group_no").agg(F.expr("min(value) AS bar"))
    )
    candidates = overrepresented.join(broadcast_if_small(cutoffs), "group_no").filter(
        "value >= bar"
    )
    with_text = lookup_join(candidates, term_texts, TERM_KEY, "inner")
    items = with_text.selectExpr("group_no", "string(term) AS item", "value")
    return _with_rank(items, "item").filter(F.col("rank") <= top_n)


def _assign_group_numbers(docs: DataFrame) -> DataFrame:
    """Number the groups in sort order. Each language takes the number of its first group."""
    numbered = with_row_number(
        docs.select(_GROUP_KEYS).distinct(), [], _GROUP_KEYS, "group_no"
    )
    lang_aggs = ("min(group_no) AS lang_no", "count(*) AS n_sources")
    return materialize(with_group_totals(numbered, ["lang"], *lang_aggs))


def _with_group_sizes(
    groups: DataFrame, uses: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add each group's total term count (N), and its language's N and vocabulary size (V)."""
    group_totals = counts.groupBy("group_no").agg(F.expr("sum(count) AS group_total"))
    lang_totals = uses.groupBy("lang_no").agg(
        F.expr("sum(total) AS lang_total"), F.expr("count(*) AS n_terms")
    )
    joined = groups.join(group_totals, "group_no", "left").join(
        lang_totals, "lang_no", "left"
    )
    return joined.fillna(0)


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    smoothing: int = 2,
    digest_bits: int = DIGEST_BITS,
) -> DataFrame:
    """Report pairwise divergences and distinctive terms per ``lang`` and ``source`` of ``docs``.

    The full ``text`` of each document is used. The ``part`` column identifies two kinds of row:

    * ``pair``: ``item`` is another source in the same language, and ``value`` is the divergence
      between the two. The row count is quadratic in the number of sources per language.
    * ``term``: ``item`` is one of the ``top_terms`` terms that occur in the source with a higher
      frequency than in its language overall, and ``value`` is the divergence contribution of
      those two frequencies.

    ``rank`` starts at 1 within each group and part, ordered by descending value and then by item.
    A language's vocabulary is the terms found in at least ``min_documents`` documents; if it is
    empty, all of the language's divergences are 0.

    A null text, language or source is treated as the empty string, and groups with no terms are
    still included. Duplicate rows count as separate documents. Texts may be of any length, other
    columns are ignored, and empty input returns no rows. ``digest_bits`` does not affect the
    result.
    """
    key_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _GROUP_KEYS
    )
    keyed_docs = docs.select(*key_cols, text_bytes().alias("text"))
    numbered_groups = _assign_group_numbers(keyed_docs)
    group_lookup = broadcast_if_small(numbered_groups)
    texts = keyed_docs.join(group_lookup, _GROUP_KEYS).select("group_no", "text")
    languages = group_lookup.select("group_no", "lang_no")
    term_stats, term_texts = find_frequent_terms(
        texts, languages, min_documents, digest_bits
    )

    explode_counts = "inline(arrays_zip(groups, counts)) AS (group_no, count)"
    counts = term_stats.selectExpr(*TERM_KEY, "total", explode_counts)
    group_sizes = _with_group_sizes(numbered_groups, term_stats, counts)
    groups = materialize(
        group_sizes.withColumn(
            "unseen", smoothed_frequency("0", "group_total", smoothing)
        )
    )
    group_stats = broadcast_if_small(groups)
    p = smoothed_frequency("count", "group_total", smoothing)
    q = smoothed_frequency("total", "lang_total", smoothing)
    freqs = block_filter_pushdown(
        counts.join(group_stats, "group_no").withColumns({"p": p, "q": q}), "p", "q"
    )

    other_sources = group_stats.selectExpr("group_no AS other_no", "source AS item")
    pairs = _with_rank(
        _pairwise_divergence(freqs, groups)
        .join(other_sources, "other_no")
        .drop("other_no"),
        "item",
    )
    terms = _top_terms(freqs, term_texts, top_terms)
    report = pairs.withColumn("part", F.lit("pair")).unionByName(
        terms.withColumn("part", F.lit("term"))
    )
    return report.join(group_stats, "group_no").select(
        *_GROUP_KEYS, "part", "item", "value", "rank"
    )
