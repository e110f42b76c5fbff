"""Ticker salting, for valuing full histories with one shuffle of trades and one of bars.

Events, share counts, daily quotes and values are all computed per ticker, so none of those steps
shuffles once trades and bars are co-partitioned by ticker. A widely held security would skew its
partition, so its holders are hashed into salt buckets (*lanes*), each with a copy of its quotes and
corporate actions. The salt is part of the ticker, ``<lane>:<ticker>``, so it is transparent to operators.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.operators.positions import filter_valid_trades
from holdbook.operators.rows import union_by_name
from holdbook.schemas import POSITION_KEY
from holdbook.session import materialize

# Work is measured in panel days. A task only streams those, but buffers its trades and bars.
DAYS_PER_TASK = 3_000_000
DAYS_PER_LANE = 500_000
_DAYS_PER_ROW = 4


class TickerSalting:
    """The salt buckets for a ledger's tickers, and the number of ``tasks`` the workload needs.

    A position's trades and a ticker's bars cannot be split across buckets. If any of them exceed
    the per-task limit, ``tasks`` is None and nothing is repartitioned by ticker: each step then
    shuffles by its own keys, which reduces same-day rows before the shuffle.
    """

    def __init__(
        self, ledger: DataFrame, bars: DataFrame, as_of: date, min_tasks: int = 1
    ):
        row_cost_sql = f"count(*) * {_DAYS_PER_ROW}"
        panel_days_sql = f"datediff(DATE '{as_of}', min(transaction_date)) + 1"
        position_costs = (
            filter_valid_trades(ledger, as_of)
            .groupBy(*POSITION_KEY)
            .agg(
                F.expr(f"{row_cost_sql} AS undivided"),
                F.expr(f"{row_cost_sql} + {panel_days_sql} AS work"),
            )
        )
        bar_costs = bars.groupBy("ticker").agg(F.expr(f"{row_cost_sql} AS undivided"))
        ticker_costs = materialize(
            union_by_name([position_costs, bar_costs])
            .groupBy("ticker")
            .agg(
                F.expr(
                    f"least(ceil(sum(work) / {DAYS_PER_LANE}), count(work)) AS lanes"
                ),
                F.expr("sum(coalesce(work, undivided)) AS work"),
                F.expr("max(undivided) AS undivided"),
            )
        )
        total_cost, max_unsplittable_cost = (
            n or 0 for n in ticker_costs.agg(F.sum("work"), F.max("undivided")).first()
        )
        fits_in_task = max_unsplittable_cost <= DAYS_PER_TASK
        parallelism = ledger.sparkSession.sparkContext.defaultParallelism
        self.tasks = (
            max(total_cost // DAYS_PER_TASK + 1, parallelism, min_tasks)
            if fits_in_task
            else None
        )
        # Each skewed ticker exceeds DAYS_PER_LANE, so there are few enough to broadcast.
        skewed_tickers = ticker_costs.filter(F.expr("lanes > 1") & F.lit(fits_in_task))
        self._popular = F.broadcast(skewed_tickers.select("ticker", "lanes"))

    def deal(self, df: DataFrame) -> DataFrame:
        """Salt each row's ticker with the bucket that its investor hashes to."""
        return self._in_lanes(df, "pmod(xxhash64(investor_id), coalesce(lanes, 1))")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each security's rows to all of its salted tickers."""
        return self._in_lanes(df, "explode(sequence(0, coalesce(lanes, 1) - 1))")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by salted ticker, unless ``tasks`` is None."""
        return df.repartition(self.tasks, "ticker") if self.tasks else df

    def _in_lanes(self, df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt = df.join(self._popular, "ticker", "left").selectExpr(
            "*", f"{salt_sql} AS lane"
        )
        return with_salt.withColumn("ticker", F.expr("lane || ':' || ticker")).select(
            *df.columns
        )


def unsalt_tickers(df: DataFrame) -> DataFrame:
    """Strip the salt prefix that :meth:`TickerSalting.deal` added to ``ticker``."""
    return df.withColumn("ticker", F.expr("substring(ticker, instr(ticker, ':') + 1)"))
