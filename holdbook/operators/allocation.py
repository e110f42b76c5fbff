"""How each investor's value is spread over a hierarchy of labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.numbers import to_minor_units, plain_decimal, round_half_even
from holdbook.operators.joins import lookup_join
from holdbook.operators.ranking import with_row_number

BY_SECTOR = ("sector", "industry")
BY_COUNTRY = ("country",)

# Between the name, the amount and the share in a treemap label.
LABEL_SEPARATOR = " \n "


def _convert_to_cents(positions: DataFrame) -> DataFrame:
    """Priced positions in whole cents, which sum exactly and in any order."""
    return positions.filter("value_eur IS NOT NULL").withColumn(
        "cents", to_minor_units("value_eur", 2)
    )


def _rollup_hierarchy(positions: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """The total, every group and every security of each investor, from one aggregate."""
    path = ["investor_id", *hierarchy, "ticker"]
    levels = ["security", *reversed(hierarchy), "total"]
    rolled_up = F.expr(" + ".join(f"int(grouping({name}))" for name in path[1:]))
    groups = [path[:length] for length in range(1, len(path))]
    security = [*path, "display_name"]
    nodes = (
        _convert_to_cents(positions)
        .groupingSets([*groups, security], *security)
        .agg(
            F.get(F.lit(levels), rolled_up).alias("node_level"),
            F.expr("sum(cents) AS cents"),
        )
    )
    return nodes.withColumns(
        {
            "node_name": F.coalesce("display_name", *reversed(hierarchy)),
            "amount_eur": F.expr("cents / 100"),
        }
    )


def compute_allocation(positions: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Break one day's labelled positions down by ``hierarchy`` and then by security.

    Values are rounded to cents before they are summed, so children add up to their parent.
    Each node has its share of the investor's total and a label for a treemap.
    """
    totals = (
        _convert_to_cents(positions)
        .groupBy("investor_id")
        .agg(F.expr("sum(cents) AS total_cents"))
    )
    gap = F.lit(LABEL_SEPARATOR)
    label = F.concat(
        "node_name", gap, plain_decimal("amount_eur"), gap, plain_decimal("share_pct")
    )
    return (
        lookup_join(_rollup_hierarchy(positions, hierarchy), totals, ["investor_id"])
        .withColumn(
            "share_pct", round_half_even("try_divide(100 * cents, total_cents)", 2)
        )
        .select(
            "investor_id",
            "node_level",
            *hierarchy,
            "ticker",
            "amount_eur",
            "share_pct",
            label.alias("node_label"),
        )
    )


def rank_allocation(positions: DataFrame) -> DataFrame:
    """Rank each investor's securities, and separately their industries, largest first."""
    details = ("node_name", "sector", "industry", "ticker", "amount_eur")
    nodes = (
        _rollup_hierarchy(positions, BY_SECTOR)
        .filter("node_level IN ('security', 'industry')")
        .select("investor_id", "node_level", *details)
    )
    order = [F.desc("amount_eur"), "node_name", "sector", "ticker"]
    ranked = with_row_number(nodes, ["investor_id", "node_level"], order, "ranking")
    return ranked.select("investor_id", "node_level", "ranking", *details)
