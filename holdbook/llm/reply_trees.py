"""Extract and rank the root-to-leaf branches of reply trees.

Each message has a ``tree_id``, a ``message_id`` within that tree, the ``parent_id`` it replies to,
a ``role``, a ``text`` and a ``score``. Other columns are ignored.

Branches are built and ranked without the texts, which are not shuffled until one final join. The
exception is rows with duplicate keys, whose texts must be compared.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdbook.operators.joins import KeySet, broadcast_if_small, lookup_join
from holdbook.operators.ranking import with_row_number
from holdbook.operators.rows import union_by_name
from holdbook.session import materialize


class _Forest(NamedTuple):
    """A set of reply trees, with the tree structure stored separately from the message texts.

    ``links`` has one row per ``node``, with its ``parent``, ``score`` and join ``key`` into
    ``texts``. A node is a struct of the ``tree_id`` and the ``id`` within that tree.
    """

    links: DataFrame
    texts: DataFrame


def _wording() -> list[Column]:
    return [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]


def _resolve_duplicate_keys(
    df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``resolve`` only to rows with a duplicate ``key``, so the rest avoid its shuffle."""
    duplicate_keys = KeySet(df.groupBy("key").count().filter("count > 1"), ["key"])
    if duplicate_keys.is_empty:
        return df
    return duplicate_keys.outside(df).unionByName(resolve(duplicate_keys.inside(df)))


def _build_forest_from_messages(messages: DataFrame) -> _Forest:
    def deduplicate(duplicates_df: DataFrame) -> DataFrame:
        min_row = F.expr("min(struct(parent, role, text, score)) AS least")
        return materialize(
            duplicates_df.groupBy("key").agg(min_row).select("key", "least.*")
        )

    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    keyed_df = messages.filter("message_id IS NOT NULL").select(
        F.expr("struct(tree_id, message_id AS id) AS key"),
        F.when(parent_id.isNotNull(), F.struct("tree_id", parent_id.alias("id"))).alias(
            "parent"
        ),
        *_wording(),
        F.expr("coalesce(nanvl(double(score), 0D), 0D) AS score"),
    )
    keyed_df = _resolve_duplicate_keys(keyed_df, deduplicate)
    links = keyed_df.selectExpr("key AS node", "parent", "score", "key")
    return _Forest(materialize(links), keyed_df.select("key", "role", "text"))


def _build_forest_from_turns(turns: DataFrame) -> _Forest:
    def add_tiebreaker(duplicates_df: DataFrame) -> DataFrame:
        # Exact duplicates are interchangeable, so an arbitrary id can spread them across tasks.
        with_ids_df = materialize(
            duplicates_df.withColumn("copy", F.monotonically_increasing_id())
        )
        numbered_df = with_row_number(
            with_ids_df, ["key"], ["role", "text", "copy"], "tie", "bigint"
        )
        return numbered_df.select(
            F.col("key").withField("tie", F.col("tie")).alias("key"), *_wording()
        )

    keyed_df = turns.select(
        F.expr("struct(conv_id, turn, 0L AS tie) AS key"), *_wording()
    )
    texts = _resolve_duplicate_keys(keyed_df, add_tiebreaker)
    order_by = [F.asc_nulls_last("turn"), "tie"]
    links = with_row_number(
        texts.select("key.*"), ["conv_id"], order_by, "id", "bigint"
    ).selectExpr(
        "struct(conv_id AS tree_id, id) AS node",
        "if(id > 1, struct(conv_id AS tree_id, id - 1 AS id), NULL) AS parent",
        "0D AS score",
        "struct(conv_id, turn, tie) AS key",
    )
    return _Forest(materialize(links), texts)


def _paths(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` from each ``leaf`` up to its root, with its ``height`` above the leaf.

    Uses pointer jumping: ``jumps`` maps each node to its ancestor ``distance`` levels up. Joining
    the paths to it doubles their length, and a self-join doubles ``distance``, so a depth of 1,000
    takes ten iterations. Completed paths drop out of the loop, which only processes ids.
    """
    jumps = nodes.filter("parent IS NOT NULL").selectExpr("node", "parent AS ancestor")
    parents = jumps.selectExpr("ancestor AS node").distinct()
    leaves = lookup_join(nodes.select("node"), parents, ["node"], "left_anti")
    active_paths = materialize(
        leaves.selectExpr("node AS leaf", "node", "0L AS height")
    )
    path_dfs = [active_paths]
    distance = 1
    num_jumps = jumps.count()
    while num_jumps:
        # Rows with a null leaf are the jumps themselves, so one join advances paths and jumps.
        paths_and_jumps = active_paths.unionByName(
            jumps.toDF("origin", "node"), allowMissingColumns=True
        )
        joined_df = materialize(lookup_join(paths_and_jumps, jumps, ["node"], "inner"))
        jumps = joined_df.filter("leaf IS NULL").selectExpr(
            "origin AS node", "ancestor"
        )
        lower_half = joined_df.filter("leaf IS NOT NULL")
        upper_half = lower_half.selectExpr(
            "leaf", "ancestor AS node", f"height + {distance} AS height"
        )
        path_dfs.append(upper_half)
        active_paths = upper_half.union(lower_half.select(upper_half.columns))
        distance = 2 * distance
        prev_num_jumps = num_jumps
        num_jumps = jumps.count()
        if num_jumps == prev_num_jumps:
            # No node reached a root in this iteration, so all remaining nodes lead into cycles.
            cyclic_nodes = jumps.selectExpr("node AS leaf")
            return lookup_join(
                union_by_name(path_dfs), cyclic_nodes, ["leaf"], "left_anti"
            )
    return union_by_name(path_dfs)


def _select_branch_turns(forest: _Forest, per_tree: int | None) -> DataFrame:
    links = forest.links
    path_nodes = materialize(
        lookup_join(_paths(links), links.drop("parent"), ["node"], "inner")
    )
    rank_window = Window.partitionBy("leaf.tree_id").orderBy(F.desc("score"), "leaf.id")
    branches = (
        path_nodes.groupBy("leaf")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(
            F.expr("round(avg(score), 9) AS score"), F.expr("count(*) AS n_turns")
        ).withColumn("rank", F.row_number().over(rank_window))
    )
    if per_tree is not None:
        branches = branches.filter(F.col("rank") <= per_tree)
    branch_turns = lookup_join(
        path_nodes.drop("score"), branches, ["leaf"], "inner"
    ).selectExpr(
        "key",
        "leaf.tree_id",
        "leaf.id AS leaf_id",
        "rank",
        "score",
        "n_turns",
        "n_turns - 1 - height AS turn",
    )
    branch_turns = broadcast_if_small(materialize(branch_turns))
    return lookup_join(branch_turns, forest.texts, ["key"], "inner").drop("key")


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top ``per_tree`` branches, or of all branches if ``None``.

    A branch is identified by ``tree_id`` and ``leaf_id``. Its ``score`` is the mean of its message
    scores and determines its ``rank``, with ties broken by the smaller leaf id. Each of its
    ``n_turns`` rows has a zero-based ``turn``, a ``role`` and a ``text``.

    A null role or text becomes an empty string, and a null score becomes zero. Null is a valid
    tree id. Messages with a null id are dropped, and duplicate ids are resolved by keeping the
    first row ordered by parent, role and text. A message whose parent is missing is treated as a
    root, and reply cycles produce no branch.
    """
    return _select_branch_turns(_build_forest_from_messages(messages), per_tree)


def turns_to_branches(turns: DataFrame) -> DataFrame:
    """Convert conversation turns to the output schema of :func:`select_best_branches`.

    The input has ``conv_id``, ``turn``, ``role`` and ``text`` columns. Each row is treated as a
    reply to the previous one, ordered by turn (nulls last), role and text. Each conversation
    therefore becomes a single-branch tree, and a duplicate row counts as an additional turn.
    """
    return _select_branch_turns(_build_forest_from_turns(turns), 1)
