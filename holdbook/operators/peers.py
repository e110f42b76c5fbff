"""Comparing investors with one another."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.numbers import to_minor_units
from holdbook.operators.joins import with_group_totals
from holdbook.operators.ranking import with_row_number
from holdbook.session import materialize

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# A percentile's rank is off by about one part in this many at most.
_PERCENTILE_ACCURACY = 1_000

SEGMENT_COUNT = 5
_MIN_TASKS = 4
_INVESTORS_PER_TASK = 200_000


def compute_index_percentiles(index: DataFrame) -> DataFrame:
    """The spread of all investors' return indices on each day, from mergeable sketches."""
    levels = F.percentile_approx(
        "twr_index", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    days = (
        index.filter("twr_index IS NOT NULL")
        .groupBy("panel_date")
        .agg(F.expr("count(*) AS investors"), levels.alias("levels"))
    )
    named = (f"levels[{at}] AS {name}" for at, name in enumerate(PERCENTILES))
    return days.selectExpr("panel_date", "investors", *named)


def compute_sector_amounts(positions: DataFrame) -> DataFrame:
    """The sectors in which each investor's labelled positions have a positive value, in cents."""
    return (
        positions.groupBy("investor_id", "sector")
        .agg(F.sum(to_minor_units("value_eur", 2)).alias("cents"))
        .filter("cents > 0")
    )


def _build_weight_vectors(amounts: DataFrame) -> DataFrame:
    """Each investor's ``weights``, an entry for every sector that anyone holds."""
    axes = with_row_number(amounts.select("sector").distinct(), [], ["sector"], "axis")
    width = axes.count()
    return (
        amounts.join(axes, "sector")
        .groupBy("investor_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(axis, cents))) AS held"),
            F.expr("sum(cents) AS total"),
        )
        .selectExpr(
            "investor_id",
            f"transform(sequence(1, {width}), axis -> coalesce(held[axis], 0) / total) AS weights",
        )
    )


def segment_investors(
    amounts: DataFrame, segments: int = SEGMENT_COUNT, seed: int = 1
) -> DataFrame:
    """Cluster investors by their sector weights with k-means.

    Each gets a ``segment`` and the ``distance`` from its mean. K-means draws its start by
    partition and row order, so both are first fixed by the data alone: the same investors
    then give the same segments on any cluster.
    """
    investors = amounts.select("investor_id").distinct().count()
    if investors == 0:
        return amounts.selectExpr("investor_id", "0 AS segment", "0D AS distance")
    vectors = materialize(
        _build_weight_vectors(amounts)
        .repartition(_MIN_TASKS + investors // _INVESTORS_PER_TASK, "investor_id")
        .sortWithinPartitions("investor_id")
        .withColumn("features", array_to_vector(F.col("weights")))
    )
    k_means = KMeans(
        k=segments, seed=seed, maxIter=100, tol=1e-6, predictionCol="segment"
    )
    model = k_means.fit(vectors)
    centre = vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    squares = "zip_with(weights, centre, (own, mean) -> pow(own - mean, 2))"
    return with_group_totals(model.transform(vectors), ["segment"], centre).selectExpr(
        "investor_id",
        "segment",
        f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square)) AS distance",
    )


def segment_profiles(amounts: DataFrame, segmented: DataFrame) -> DataFrame:
    """Each segment's number of ``investors`` and its ``mean_weight`` in every sector it holds."""
    sizes = segmented.groupBy("segment").agg(F.expr("count(*) AS investors"))
    return (
        with_group_totals(amounts, ["investor_id"], "sum(cents) AS total")
        .join(segmented, "investor_id")
        .groupBy("segment", "sector")
        .agg(F.expr("sum(cents / total) AS weight"))
        .join(sizes, "segment")
        .selectExpr(
            "segment", "investors", "sector", "weight / investors AS mean_weight"
        )
    )
