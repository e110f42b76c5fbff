"""Parse company addresses and geocode them against a gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.cells import normalize_whitespace
from holdbook.operators.joins import lookup_join
from holdbook.operators.lookups import apply_overrides
from holdbook.operators.rows import keep_first
from holdbook.session import materialize

# Address formats to look up, from most to least specific. Stored profiles reference a format
# by its position, so the duplicate entry must stay.
CANDIDATE_FORMATS = (
    ("street", "house_number", "postal_code", "city", "country"),
    ("street", "postal_code", "city", "country"),
    ("street", "postal_code", "city", "country"),
    ("house_number", "street", "postal_code", "city", "state", "country"),
    ("street", "postal_code", "city", "state", "country"),
    ("postal_code", "city", "state", "country"),
)
OVERRIDABLE_PARTS = ("country", "postal_code")
LOCATION_COLUMNS = ("ticker", "candidate_no", "matched_address", "lon", "lat")


def with_address_parts(profiles: DataFrame, lookups: DataFrame) -> DataFrame:
    """Parse ``address`` as "street, city, [state,] country, postal code" into separate columns.

    Parsing is positional and gets some addresses wrong, such as those with a floor in the
    second field. Manually maintained overrides in ``lookups`` correct individual cases.
    """
    parts = {
        "street": F.regexp_replace(F.expr("fields[0]"), r"\d", ""),
        "house_number": F.regexp_extract("address", r"(\d++)[,\s]", 1),
        "city": "if(size(fields) > 2, fields[1], NULL)",
        "state": F.regexp_extract("address", r"\s([A-Z]{1,2}),", 1),
        "country": "if(size(fields) > 2, element_at(fields, -2), NULL)",
        "postal_code": "element_at(fields, -1)",
    }
    parsed = (
        profiles.selectExpr("*", "split(address, ',') AS fields")
        .withColumns({name: normalize_whitespace(part) for name, part in parts.items()})
        .drop("fields")
    )
    return apply_overrides(parsed, lookups, OVERRIDABLE_PARTS)


def build_address_candidates(companies: DataFrame) -> DataFrame:
    """Build each company's numbered candidate addresses. Only the state part may be null."""
    candidate_exprs = (
        " || ', ' || ".join(
            "coalesce(state, '')" if part == "state" else part for part in fmt
        )
        for fmt in CANDIDATE_FORMATS
    )
    return (
        companies.selectExpr(
            "ticker",
            f"posexplode(array({', '.join(candidate_exprs)})) AS (at, candidate)",
        )
        .filter("candidate IS NOT NULL")
        .selectExpr("ticker", "at + 1 AS candidate_no", "candidate AS matched_address")
    )


def geocode(companies: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the coordinates of each company's first candidate address that matches the gazetteer.

    The gazetteer is first deduplicated by address, so an address shared by many companies
    and many places cannot cause join fan-out.
    """
    companies = materialize(companies)
    valid_places = gazetteer.filter("lon IS NOT NULL AND lat IS NOT NULL")
    places = keep_first(valid_places, ["address"], "place_id").selectExpr(
        "address AS matched_address", "lon", "lat"
    )
    matches = lookup_join(
        build_address_candidates(companies), places, ["matched_address"], "inner"
    )
    best_matches = keep_first(matches, ["ticker"], "candidate_no").select(
        *LOCATION_COLUMNS
    )
    return companies.join(best_matches, "ticker", "left")
