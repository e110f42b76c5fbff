"""Convert between an ``items`` map column and a wide table with one column per item.

Item names come from external data and can be any string. Each column is named after its item
unless the name would collide in Spark, as with ``Cash`` and ``cash`` or an item named ``ticker``.
Names that come later in code point order then get a suffix: ``cash~1``, ``cash~2`` and so on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.columns import named

_SUFFIX_PATTERN = re.compile(r"~[0-9]+\Z")


def _casefold_name(name: str) -> str:
    """Normalize names that Spark or Parquet treat as equal, such as İ and i, to one key."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def column_names(items: Iterable[str], reserved_names: Sequence[str]) -> dict[str, str]:
    """Map each item to a unique column name, regardless of input order or duplicates."""
    name_counts = Counter(map(_casefold_name, ["", *reserved_names]))
    item_columns = {}
    for item in sorted(set(items)):
        # Always suffix a name that already looks suffixed, so stripping one suffix is safe.
        collisions = name_counts[_casefold_name(item)]
        item_columns[item] = (
            f"{item}~{collisions}"
            if collisions or _SUFFIX_PATTERN.search(item)
            else item
        )
        name_counts[_casefold_name(item)] += 1
    return item_columns


def get_item_columns(wide_df: DataFrame, fixed_cols: Sequence[str]) -> dict[str, str]:
    """Recover the :func:`column_names` mapping that a wide table was written with."""
    return {
        _SUFFIX_PATTERN.sub("", column): column
        for column in wide_df.columns
        if column not in fixed_cols
    }


def collect_item_names(df: DataFrame) -> list[str]:
    """Collect the distinct ``items`` keys. Each becomes a column, so the list is schema-sized."""
    return [
        name
        for (name,) in df.selectExpr("explode(map_keys(items))").distinct().collect()
    ]


def pivot_items(df: DataFrame, item_columns: Mapping[str, str]) -> DataFrame:
    value_cols = (
        F.col("items")[item].alias(column) for item, column in item_columns.items()
    )
    return df.select(*df.drop("items").columns, *value_cols)


def pack_items(wide_df: DataFrame, fixed_cols: Sequence[str]) -> DataFrame:
    """Keep ``fixed_cols`` and pack the other columns' non-null values into an ``items`` map."""
    entries = (
        (F.lit(item), named(column))
        for item, column in get_item_columns(wide_df, fixed_cols).items()
    )
    items = F.create_map(*(expr for entry in entries for expr in entry)).cast(
        "map<string, double>"
    )
    return wide_df.select(
        *fixed_cols, F.map_filter(items, lambda _, v: v.isNotNull()).alias("items")
    )
