"""Dashboard filters and the filter values available to each investor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.dates import subtract_months
from holdbook.operators.joins import lookup_join
from holdbook.operators.positions import (
    clip_spans,
    build_holding_spans,
    scope_to_institutions,
)
from holdbook.operators.ranking import with_row_number
from holdbook.operators.securities import with_classes
from holdbook.operators.timeseries import get_date_bounds
from holdbook.schemas import POSITION_KEY

DEFAULT_MONTHS = 3


@dataclass(frozen=True)
class Selection:
    """An inclusive date range and lists of allowed values. Unset filters match everything."""

    start: date | None = None
    end: date | None = None
    institutions: Sequence[str] = ()
    currencies: Sequence[str] = ()
    countries: Sequence[str] = ()
    sectors: Sequence[str] = ()
    industries: Sequence[str] = ()
    securities: Sequence[str] = ()

    @property
    def labels(self) -> dict[str, Sequence[str]]:
        """The active security classification filters, keyed by column name."""
        filters = {
            "country": self.countries,
            "sector": self.sectors,
            "industry": self.industries,
            "display_name": self.securities,
        }
        return {column: allowed for column, allowed in filters.items() if allowed}

    @classmethod
    def recent(cls, as_of: date, **filters: Sequence[str]) -> Selection:
        """Create a selection for the dashboard's default range: three months through ``as_of``."""
        return cls(subtract_months(as_of, DEFAULT_MONTHS), as_of, **filters)


def select_spans(events: DataFrame, selection: Selection, as_of: date) -> DataFrame:
    """Build holding spans filtered by the selected institutions, date range and currencies.

    Order matters. The institution filter determines which trades count, so it runs before share
    counts are computed. The date filter runs afterwards, so earlier purchases carry into the
    range. All filters run before spans are exploded, so only selected days are priced.
    """
    spans = build_holding_spans(
        scope_to_institutions(events, selection.institutions), as_of
    )
    if selection.start or selection.end:
        spans = clip_spans(spans, selection.start, selection.end)
    if selection.currencies:
        spans = spans.filter(F.col("transaction_currency").isin(*selection.currencies))
    return spans


def select_securities(
    spans: DataFrame, classes: DataFrame, selection: Selection
) -> DataFrame:
    """Keep spans whose security matches every active classification filter."""
    for column, allowed in selection.labels.items():
        classes = classes.filter(F.col(column).isin(*allowed))
    return lookup_join(spans, classes, ["ticker"], "left_semi")


def get_facet_values(spans: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each investor's values for every filter, with their sort position and date range.

    An institution's range covers its trade dates; all other ranges cover the holding period.
    """
    holding_periods = spans.groupBy(
        *POSITION_KEY, "financial_institution", "transaction_currency"
    ).agg(
        F.expr("min(span_start) AS first_day"),
        F.expr("max(span_start) AS last_trade"),
        F.expr("max(span_end) AS last_held"),
    )
    facets = with_classes(holding_periods, classes).selectExpr(
        "investor_id",
        "first_day",
        """stack(6,
            'institution', financial_institution, last_trade,
            'currency', transaction_currency, last_held,
            'country', country, last_held,
            'sector', sector, last_held,
            'industry', industry, last_held,
            'security', display_name, last_held) AS (facet, facet_value, last_day)""",
    )
    facet_key = ["investor_id", "facet", "facet_value"]
    facet_bounds = get_date_bounds(
        facets.filter("facet_value IS NOT NULL"), facet_key, "first_day", "last_day"
    )
    ranked = with_row_number(
        facet_bounds, ["investor_id", "facet"], ["facet_value"], "sort_position"
    )
    return ranked.select(*facet_key, "sort_position", "first_date", "last_date")
