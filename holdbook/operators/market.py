"""Exchange rates and closing prices as daily series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.dates import in_date_range
from holdbook.functions.numbers import finite
from holdbook.operators.rows import keep_first
from holdbook.operators.timeseries import forward_fill_daily, pack_months
from holdbook.schemas import BAR_KEY, CLOSE_COLUMNS

# The FX series to load. Each symbol ends in its quote currency, with EUR as the base.
FX_SYMBOLS = ("ECB/EURUSD", "ECB/EURGBP")
FX_HISTORY_START = date(1970, 1, 1)


def get_observed_rates(
    series: DataFrame,
    end: date,
    start: date = FX_HISTORY_START,
    symbols: Sequence[str] = FX_SYMBOLS,
) -> DataFrame:
    """Return EUR per currency unit for each quoted day, using that day's first valid observation.

    London prices are in pence, so GBP is converted to ``GBX`` (1/100 of a pound).
    """
    valid_rates = series.filter(
        F.col("symbol").isin(*symbols)
        & in_date_range("rate_date", start, end)
        & (finite("fx_value") > 0)
    ).selectExpr(
        "right(symbol, 3) AS quoted", "rate_date", "observation_id", "fx_value"
    )
    return keep_first(
        valid_rates, ["quoted", "rate_date"], "observation_id"
    ).selectExpr(
        "if(quoted = 'GBP', 'GBX', quoted) AS currency",
        "rate_date",
        "1 / fx_value / if(quoted = 'GBP', 100, 1) AS market_exchange_rate",
    )


def forward_fill_rates(rates: DataFrame, as_of: date) -> DataFrame:
    """Forward-fill each currency's rate to every calendar day, with its ``observed_date``."""
    with_observed_date = rates.selectExpr("*", "rate_date AS observed_date")
    return forward_fill_daily(with_observed_date, ["currency"], "rate_date", as_of)


def deduplicate_bars(bars: DataFrame, id_column: str = "bar_id") -> DataFrame:
    """Keep the first stored bar for each ticker and date. Bars with a null date are dropped."""
    return keep_first(bars.filter("price_date IS NOT NULL"), BAR_KEY, id_column)


def get_observed_closes(bars: DataFrame, id_column: str = "bar_id") -> DataFrame:
    """Return the three close columns per ticker and date, with ``close_date`` if there is a raw close."""
    deduplicated = deduplicate_bars(
        bars.select(*BAR_KEY, id_column, *CLOSE_COLUMNS), id_column
    )
    closes = deduplicated.select(
        *BAR_KEY, *(finite(name).alias(name) for name in CLOSE_COLUMNS)
    )
    return closes.selectExpr(
        "*", "if(closing_price IS NULL, NULL, price_date) AS close_date"
    )


def forward_fill_closes(closes: DataFrame, as_of: date) -> DataFrame:
    """Forward-fill each ticker's closes to every calendar day, each column independently."""
    return forward_fill_daily(closes, ["ticker"], "price_date", as_of)


@dataclass(frozen=True)
class Market:
    """Market data for valuing positions through ``as_of``, and from ``start`` if one is given.

    ``closes`` has the raw close from :func:`get_observed_closes` and any of its other columns
    that a report needs. ``rates`` comes from :func:`get_observed_rates`. ``tasks``, if set, is the
    number of partitions used for valuation. If ``is_gathered``, closes and spans are co-partitioned
    by ticker, and valuation runs in those partitions, or in ``tasks`` partitions keyed by ticker.
    """

    closes: DataFrame
    rates: DataFrame
    as_of: date
    start: date | None = None
    tasks: int | None = None
    is_gathered: bool = False

    @cached_property
    def price_columns(self) -> list[str]:
        return [name for name in self.closes.columns if name not in BAR_KEY]

    @cached_property
    def price_months(self) -> DataFrame:
        daily_prices = forward_fill_daily(
            self.closes, ["ticker"], "price_date", self.as_of, self.start
        )
        packed_prices = pack_months(
            daily_prices, ["ticker"], "price_date", "prices", with_eve=True
        )
        if self.is_gathered and self.tasks:
            return packed_prices.repartition(self.tasks, "packed_key_0")
        return packed_prices

    @cached_property
    def rate_months(self) -> DataFrame:
        daily_rates = forward_fill_daily(
            self.rates, ["currency"], "rate_date", self.as_of
        )
        # Safe to broadcast: only configured FX symbols have rates, so the date range bounds the size.
        return F.broadcast(
            pack_months(daily_rates, ["currency"], "rate_date", "rates", with_eve=True)
        )
