"""Fuzzy geocoding of addresses that the gazetteer spells differently or covers only partially.

Addresses are never compared pairwise. Both sides are reduced to match keys at several
levels of precision, the gazetteer is aggregated to one place per key, and an equi-join
finds the matches. A city with a million places therefore costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.functions.cells import normalize_whitespace
from holdbook.functions.columns import ColumnLike, as_column
from holdbook.functions.numbers import finite
from holdbook.operators.rows import block_filter_pushdown, keep_first, union_by_name

# The address components that must match at each level, from most to least precise.
STREET_LEVELS = {
    "house": ("spelling", "house_number", "city", "country"),
    "street": ("spelling", "city", "country"),
}
AREA_LEVELS = {
    "postal_code": ("postal_code", "country"),
    "city": ("city", "country"),
    "city_name": ("lone_city",),
}
LEVELS = (*STREET_LEVELS, *AREA_LEVELS)

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøšùúûüýž"
_UNACCENTED = "aaaaaaceeeeiiiinoooooosuuuuyz"
_HOUSE_NUMBER_PATTERN = r"^\d+[a-z]?\z"
_POSTAL_CODE_PATTERN = r"^(?!.*\p{L}{4}).*\d"
_STATE_PATTERN = r"^[a-z]{0,2}\z"
_BUILDING_UNIT_PATTERN = r"\b(?:floor|suite|unit|level|room|building)\b"

# Shorter street names are too easily confused with another street's abbreviation or misspelling.
_MIN_FUZZY_LENGTH = 5


def _normalize_text(text: ColumnLike) -> Column:
    """Lowercase the text and remove accents and all punctuation except commas and periods."""
    unaccented = F.translate(F.lower(as_column(text)), _ACCENTED, _UNACCENTED)
    return normalize_whitespace(
        F.regexp_replace(
            F.regexp_replace(unaccented, r"\p{M}", ""), r"[^\p{L}\d,.]", " "
        )
    )


def _with_address_fields(df: DataFrame) -> DataFrame:
    """Split ``address`` into fields and classify them by pattern, since their order varies.

    ``codes`` holds house numbers and postal codes, and ``names`` the street, city and country.
    """

    def is_name(field: Column, index: Column) -> Column:
        is_building_unit = (index > 0) & field.rlike(_BUILDING_UNIT_PATTERN)
        return ~(
            field.rlike(_POSTAL_CODE_PATTERN)
            | field.rlike(_STATE_PATTERN)
            | is_building_unit
        )

    field_groups = {
        "names": F.filter("fields", is_name),
        "codes": F.filter("fields", lambda field: field.rlike(_POSTAL_CODE_PATTERN)),
    }
    with_fields = df.withColumn("fields", F.split(_normalize_text("address"), " ?, ?"))
    return block_filter_pushdown(with_fields.withColumns(field_groups), *field_groups)


def _parse_gazetteer_addresses(gazetteer: DataFrame) -> DataFrame:
    """Parse addresses whose house number precedes the postal code. A single code is used as both."""
    valid_places = gazetteer.filter(
        finite("lon").isNotNull() & finite("lat").isNotNull()
    )
    has_house_number = F.expr("size(names) > 2") & F.get("codes", 0).rlike(
        _HOUSE_NUMBER_PATTERN
    )
    return _with_address_fields(valid_places).withColumns(
        {
            "street": F.expr("if(size(names) > 2, names[0], NULL)"),
            "house_number": F.when(has_house_number, F.get("codes", 0)),
            "postal_code": F.expr("try_element_at(codes, -1)"),
            "city": F.expr("try_element_at(names, -2)"),
            "lone_city": F.expr("try_element_at(names, -2)"),
            "country": F.expr("try_element_at(names, -1)"),
        }
    )


def _parse_company_addresses(companies: DataFrame) -> DataFrame:
    """Parse addresses. Full ones keep their country and postal code, which may be manual overrides."""
    has_postal_code = _normalize_text("postal_code").rlike(_POSTAL_CODE_PATTERN)
    parsed_country = F.expr("if(size(names) > 1, element_at(names, -1), NULL)")
    street = F.expr("if(size(names) > 2, names[0], NULL)")
    house_number_pattern = r"(?:^| )(\d+[a-z]?)(?= |\z)"
    return _with_address_fields(companies).select(
        "ticker",
        normalize_whitespace(F.regexp_replace(street, house_number_pattern, "")).alias(
            "street"
        ),
        normalize_whitespace(F.regexp_extract(street, house_number_pattern, 1)).alias(
            "house_number"
        ),
        F.when(has_postal_code, _normalize_text("postal_code")).alias("postal_code"),
        F.expr("try_element_at(names, -2) AS city"),
        F.expr("if(size(names) = 1, names[0], NULL) AS lone_city"),
        F.coalesce(
            F.when(has_postal_code, _normalize_text("country")), parsed_country
        ).alias("country"),
    )


def _hash_spelling_variants(is_company: bool) -> Column:
    """Return the hashed spelling variants of ``street``, each with its ``edits`` penalty.

    Two names are one typo apart if deleting a character from one or both makes them equal.
    A name that ends in a period is an abbreviation, and matches the corresponding prefix of
    the other side's full name. Prefixes are hashed with the side that they should match,
    so two full names never match on a shared prefix.
    """
    char_positions = f"if(length(street) < {_MIN_FUZZY_LENGTH}, array(), sequence(1, length(street)))"
    prefix_lengths = f"filter({char_positions}, at -> at >= {_MIN_FUZZY_LENGTH})"
    return F.expr(f"""array_distinct(concat(
            array(struct(xxhash64(street) AS spelling, 0 AS edits),
                  struct(xxhash64(street, {is_company}) AS spelling, 0 AS edits)),
            transform({prefix_lengths}, at -> struct(
                xxhash64(left(street, at) || '.', {not is_company}) AS spelling, 1 AS edits)),
            transform({char_positions}, at -> struct(
                xxhash64(overlay(street, '', at, 1)) AS spelling, 2 AS edits))))""")


def _build_match_keys(
    addresses: DataFrame, is_company: bool, *passthrough_cols: str
) -> DataFrame:
    def stack_keys(df: DataFrame, levels: dict[str, tuple[str, ...]]) -> DataFrame:
        key_exprs = (
            f"{LEVELS.index(level)}, " + " || ',' || ".join(key_cols)
            for level, key_cols in levels.items()
        )
        stack_sql = (
            f"stack({len(levels)}, {', '.join(key_exprs)}) AS (level_no, match_key)"
        )
        return df.selectExpr(*passthrough_cols, "edits", stack_sql).filter(
            "match_key IS NOT NULL"
        )

    streets = addresses.filter("street IS NOT NULL").select(
        "*", F.inline(_hash_spelling_variants(is_company))
    )
    areas = addresses.withColumns(
        {"edits": F.lit(0), "postal_code": F.expr("replace(postal_code, ' ')")}
    )
    return union_by_name(
        [stack_keys(streets, STREET_LEVELS), stack_keys(areas, AREA_LEVELS)]
    )


def fuzzy_geocode(companies: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each company's most precise fuzzy match, or nulls when there is none.

    ``companies`` has ``ticker``, ``address``, ``country`` and ``postal_code``. Matching tolerates
    differences in case, accents, punctuation and field order, an abbreviated street name and one
    typo in it. ``match_level`` gives the precision of the match. The coordinates are the centroid
    of the matching ``places``, of which ``matched_address`` is the first. A city given without
    a country matches only if exactly one country has a city of that name.
    """
    centroid_lon_sql = "degrees(atan2(sum(sin(radians(lon))), sum(cos(radians(lon)))))"
    places = (
        _build_match_keys(
            _parse_gazetteer_addresses(gazetteer),
            False,
            "place_id",
            "country",
            "lon",
            "lat",
        )
        .groupBy("level_no", "match_key", F.expr("edits AS place_edits"))
        .agg(
            F.expr("min(place_id) AS place_id"),
            F.expr("count(*) AS places"),
            F.expr(f"round({centroid_lon_sql}, 6) AS lon"),
            F.expr("round(avg(lat), 6) AS lat"),
            F.expr("min(xxhash64(country)) = max(xxhash64(country)) AS in_one_country"),
        )
        .filter("in_one_country")
    )
    matches = _build_match_keys(
        _parse_company_addresses(companies), True, "ticker"
    ).join(places, ["level_no", "match_key"])
    precedence = ("level_no", "edits + place_edits", "place_id", "match_key")
    best_matches = keep_first(matches, ["ticker"], *precedence)
    with_address = best_matches.join(
        gazetteer.selectExpr("place_id", "address AS matched_address"), "place_id"
    )
    return (
        companies.select("ticker", "address")
        .join(with_address, "ticker", "left")
        .select(
            "ticker",
            "address",
            F.get(F.lit(list(LEVELS)), "level_no").alias("match_level"),
            "matched_address",
            "places",
            "lon",
            "lat",
        )
    )
