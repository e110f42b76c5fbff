"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.operators.joins import lookup_join
from holdbook.session import materialize


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract a batch of edges into one star per component, rooted at its smallest node."""
    endpoints = np.concatenate((links["node"].to_numpy(), links["root"].to_numpy()))
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    non_root = nodes[parent] != nodes
    return pa.table({"node": nodes[non_root], "root": nodes[parent[non_root]]})


def connected_components(
    links: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``links`` is an edge list with two bigint columns. Each iteration hash-partitions the edges
    into groups of about ``edges_per_task``, contracts each group with union-find, and then
    repoints every edge from its root to that root's own smallest root. The second step is an
    aggregation and a join, so the edges of a giant component are never skewed into one task.
    This is the alternating algorithm of Kiveris et al., "Connected components in MapReduce and
    beyond" (2014). The number of iterations is roughly logarithmic in the longest path.
    """
    edges = links.toDF("a", "b").filter("a <> b")
    links = materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    n_edges = links.count()
    while n_edges:
        bucket = F.pmod(F.xxhash64("node"), F.lit(math.ceil(n_edges / edges_per_task)))
        grouped = links.select("node", "root", bucket.alias("group")).groupBy("group")
        stars = materialize(
            grouped.applyInArrow(_contract_edges, "node bigint, root bigint")
        )
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        links = materialize(
            lookup_join(stars, parents, ["root"]).selectExpr(
                "node", "coalesce(above, root) AS root", "above"
            )
        )
        n_edges, n_nodes, n_updated = links.selectExpr(
            "count(*)", "count(DISTINCT node)", "count(above)"
        ).first()
        if n_edges == n_nodes and not n_updated:
            break
    return links.select("node", "root")
