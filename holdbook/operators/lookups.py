"""Manually maintained lookup lists: symbol renames, series names, routing and overrides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.operators.joins import lookup_join, with_group_totals
from holdbook.operators.rows import keep_first
from holdbook.session import materialize

SYMBOL_MAP = "symbol_map"
ETFS = "etf"
EXCHANGE_EXPORTS = "exchange_export"
BENCHMARK_LISTS = ("index", "commodity")


def _filter_entries(lookups: DataFrame, *list_names: str) -> DataFrame:
    return lookups.filter(
        F.col("list_name").isin(*list_names) & F.expr("lookup_key IS NOT NULL")
    )


def get_mapping(
    lookups: DataFrame, list_name: str, key_col: str, value_col: str
) -> DataFrame:
    """Return a list as key and value columns, keeping the first non-null value for each key."""
    entries = _filter_entries(lookups, list_name).filter("lookup_value IS NOT NULL")
    return entries.groupBy(F.expr(f"lookup_key AS {key_col}")).agg(
        F.expr(f"min_by(lookup_value, lookup_id) AS {value_col}")
    )


def replace_lists(lookups: DataFrame, replacements: DataFrame) -> DataFrame:
    """Overwrite every list that appears in ``replacements`` and keep the others unchanged."""
    replaced_lists = replacements.select("list_name").distinct()
    return lookup_join(lookups, replaced_lists, ["list_name"], "left_anti").unionByName(
        replacements
    )


def flag_effective_entries(entries: DataFrame) -> DataFrame:
    """Drop entries with a null key and flag the effective entry for each list and key.

    The first entry takes precedence, or in the symbol map the first with a non-null value.
    """
    is_eligible = f"list_name <> '{SYMBOL_MAP}' OR lookup_value IS NOT NULL"
    with_effective_id = with_group_totals(
        entries.filter("lookup_key IS NOT NULL"),
        ["list_name", "lookup_key"],
        f"min(if({is_eligible}, lookup_id, NULL)) AS effective_id",
    )
    return with_effective_id.selectExpr(
        *entries.columns, "lookup_id <=> effective_id AS is_effective"
    )


def flag_listed(
    df: DataFrame, lookups: DataFrame, list_name: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's ticker is on the given list."""
    listed_tickers = _filter_entries(lookups, list_name).selectExpr(
        "lookup_key AS ticker", f"true AS {flag_col}"
    )
    return df.join(listed_tickers.distinct(), "ticker", "left").fillna(
        False, [flag_col]
    )


def apply_overrides(
    df: DataFrame, lookups: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Override each column with the per-ticker values from the lookup list of the same name."""
    overrides = (
        _filter_entries(lookups, *columns)
        .filter("lookup_value IS NOT NULL")
        .groupBy(F.expr("lookup_key AS ticker"))
        .agg(
            *(
                F.expr(
                    f"min_by(lookup_value, if(list_name = '{c}', lookup_id, NULL)) AS true_{c}"
                )
                for c in columns
            )
        )
    )
    return (
        df.join(overrides, "ticker", "left")
        .withColumns({c: F.coalesce(f"true_{c}", c) for c in columns})
        .select(*df.columns)
    )


def get_benchmark_series(lookups: DataFrame) -> DataFrame:
    """Return the tracked indices and commodities, each with its kind and name."""
    benchmarks = _filter_entries(lookups, *BENCHMARK_LISTS).selectExpr(
        "lookup_id",
        "lookup_key AS ticker",
        "list_name AS series_kind",
        "lookup_value AS series_name",
    )
    return keep_first(benchmarks, ["ticker"], "lookup_id").drop("lookup_id")


def resolve_rename_chains(lookups: DataFrame) -> DataFrame:
    """Resolve each mapped symbol to its final ticker, and flag chains that end in a cycle.

    Uses pointer jumping: each iteration extends every unresolved path with the path of the symbol
    it has reached, doubling its length, so a chain of n renames takes about log2(n) iterations.
    Any terminating path contains a shorter one that resolves in the next iteration, so once an
    iteration resolves none, the remaining paths are in or lead into cycles.
    """
    renames = get_mapping(lookups, SYMBOL_MAP, "symbol", "reached")
    renamed_symbols = renames.filter("symbol <> reached").selectExpr(
        "symbol AS reached", "true AS is_open"
    )
    paths = materialize(
        lookup_join(renames, renamed_symbols, ["reached"]).selectExpr(
            "symbol",
            "reached",
            "bigint(symbol <> reached) AS hops",
            "is_open IS NOT NULL AS is_open",
        )
    )
    prev_unresolved_count = None
    unresolved_count = paths.filter("is_open").count()
    while unresolved_count not in (0, prev_unresolved_count):
        next_paths = paths.selectExpr(
            "symbol AS reached", "struct(reached, hops, is_open) AS onward"
        )
        extended_paths = lookup_join(
            paths.filter("is_open"), next_paths, ["reached"]
        ).selectExpr(
            "symbol", "onward.reached", "hops + onward.hops AS hops", "onward.is_open"
        )
        paths = materialize(paths.filter("NOT is_open").unionByName(extended_paths))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.filter("is_open").count()
    return paths.selectExpr(
        "symbol",
        "if(is_open, NULL, reached) AS final_ticker",
        "int(if(is_open, NULL, hops)) AS hops",
        "is_open AS in_circle",
    )
