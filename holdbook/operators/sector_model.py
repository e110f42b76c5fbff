"""Predict a company's sector from its financial figures and price behaviour.

The model is naive Bayes over long-format features, so figure names need not be known in
advance and a missing figure contributes no evidence. Its parameters are counts and sums,
so training is a single aggregation and a company's own contribution can be subtracted at
scoring time. This gives every labelled company a leave-one-out prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.operators.joins import with_group_totals
from holdbook.operators.rows import union_by_name
from holdbook.operators.timeseries import date_ordered_window
from holdbook.session import materialize

# A constant feature present for every company; its counts give the sector sizes.
_PRESENCE_FEATURE = "company"
# Degrees of freedom of the Student-t likelihood, which keeps a single outlier from dominating.
_STUDENT_T_DOF = 5
_MIN_VARIANCE = 1e-8


def build_company_features(
    companies: DataFrame, figures: DataFrame, closes: DataFrame
) -> DataFrame:
    """Return one row per company and ``feature``, with ``value`` on a signed log scale.

    ``companies`` must have ``ticker`` and ``known_sector``; the label is passed through.
    """
    price = F.expr("adjusted_dividends_price")
    daily_return = F.log(price) - F.log(
        F.lag(price).over(date_ordered_window(["ticker"], "price_date"))
    )
    price_features = (
        closes.filter(price > 0)
        .select("ticker", daily_return.alias("r"))
        .groupBy("ticker")
        .agg(F.expr("stddev_samp(r) AS volatility"), F.expr("avg(r) AS drift"))
        .unpivot("ticker", ["volatility", "drift"], "feature", "value")
    )
    figure_features = figures.selectExpr(
        "ticker", "'figure ' || figure_name AS feature", "figure_value AS value"
    )
    presence_features = companies.selectExpr(
        "ticker", f"'{_PRESENCE_FEATURE}' AS feature", "0D AS value"
    )
    return (
        union_by_name([figure_features, price_features, presence_features])
        .filter("value IS NOT NULL")
        .withColumn("value", F.expr("sign(value) * (ln(abs(value) + 0.01) - ln(0.01))"))
        .join(companies, "ticker")
    )


def fit(features: DataFrame) -> DataFrame:
    """Fit the model: each feature's count, sum and sum of squares, per sector and overall."""
    sector_stats = (
        features.filter("known_sector IS NOT NULL")
        .groupBy("feature", F.expr("known_sector AS sector"))
        .agg(
            F.expr("count(*) AS sector_count"),
            F.expr("sum(value) AS sector_sum"),
            F.expr("sum(value * value) AS sector_squares"),
        )
    )
    overall_exprs = (
        f"sum(sector_{stat}) AS overall_{stat}" for stat in ("count", "sum", "squares")
    )
    return with_group_totals(sector_stats, ["feature"], *overall_exprs)


def _log_likelihood(mean: Column, mean_square: Column) -> Column:
    variance = F.greatest(mean_square - mean * mean, F.lit(_MIN_VARIANCE))
    z_squared = F.pow(F.expr("value") - mean, 2) / variance
    return (
        -(F.log(variance) + F.log1p(z_squared / _STUDENT_T_DOF) * (_STUDENT_T_DOF + 1))
        / 2
    )


def _score_sectors(model: DataFrame, features: DataFrame) -> DataFrame:
    """Score each company and sector as log(sector size) plus the summed log-likelihood ratios.

    Each sector is smoothed with one pseudo-observation from the overall distribution, which
    stabilizes the estimates for rare sectors.
    """

    def leave_one_out_stats(prefix: str, is_member: str) -> list[Column]:
        own_terms = {"count": "1", "sum": "value", "squares": "value * value"}
        return [
            F.expr(f"{prefix}_{stat} - if({is_member}, {term}, 0)")
            for stat, term in own_terms.items()
        ]

    peer_count, peer_sum, peer_squares = leave_one_out_stats(
        "sector", "known_sector = sector"
    )
    total_count, total_sum, total_squares = leave_one_out_stats(
        "overall", "known_sector IS NOT NULL"
    )
    mean = F.try_divide(total_sum, total_count)
    mean_square = F.try_divide(total_squares, total_count)
    sector_log_likelihood = _log_likelihood(
        (peer_sum + mean) / (peer_count + 1),
        (peer_squares + mean_square) / (peer_count + 1),
    )
    has_variance = mean_square - mean * mean > _MIN_VARIANCE
    log_ratio = F.when(
        has_variance, sector_log_likelihood - _log_likelihood(mean, mean_square)
    ).otherwise(0.0)
    sector_size = F.max(F.when(F.col("feature") == _PRESENCE_FEATURE, peer_count))
    return (
        features.join(model, "feature")
        .groupBy("ticker", "sector")
        .agg(F.round(F.log(sector_size) + F.sum(log_ratio), 6).alias("score"))
        .filter("score IS NOT NULL")
    )


def predict(model: DataFrame, features: DataFrame) -> DataFrame:
    """Predict each company's most likely sector, with its probability as ``confidence``.

    Companies used to fit ``model`` must keep their training labels, and new companies must have
    a null ``known_sector``. The prediction is null if there is no other labelled company.
    """
    scores = materialize(_score_sectors(model, features))
    predictions = (
        with_group_totals(scores, ["ticker"], "max(score) AS best")
        .groupBy("ticker")
        .agg(
            F.expr("min(if(score = best, sector, NULL)) AS predicted_sector"),
            F.expr("round(1 / sum(exp(score - best)), 6) AS confidence"),
        )
    )
    companies = features.filter(F.col("feature") == _PRESENCE_FEATURE).select(
        "ticker", "known_sector"
    )
    return companies.join(predictions, "ticker", "left")


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the accuracy on labelled companies and the majority-class baseline."""
    sector_counts = (
        predictions.filter("known_sector IS NOT NULL")
        .groupBy("known_sector")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(predicted_sector = known_sector) AS hits"),
        )
    )
    return sector_counts.agg(
        F.expr("coalesce(sum(size), 0) AS labelled"),
        F.expr("sum(hits) / sum(size) AS accuracy"),
        F.expr("max(size) / sum(size) AS commonest_share"),
    )
