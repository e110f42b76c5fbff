"""Accuracy and invariant tests for jobs with model-based or approximate results."""

from __future__ import annotations

import json
import math
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from holdbook.operators import peers, sector_model
from holdbook.plans import companies, returns
from holdbook.sources.store import TableStore
from tests.comparison import SqlResults
from tests.tables import day, values


def test_percentile_rank_error_is_within_one_percent(spark):
    index_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        f"date_add(DATE '{day(1)}', int(id % 2)) AS panel_date",
        "if(id % 7 = 0, NULL, exp(randn(1))) AS twr_index",
    )
    index_pdf = index_df.toPandas().dropna()
    for row in peers.compute_index_percentiles(index_df).collect():
        sorted_values = np.sort(
            index_pdf.twr_index[index_pdf.panel_date == row.panel_date]
        )
        assert row.investors == len(sorted_values)
        for name, quantile in peers.PERCENTILES.items():
            assert np.searchsorted(sorted_values, row[name]) / len(
                sorted_values
            ) == approx(quantile, abs=0.01)


def test_segments_are_compact_and_match_published_profiles(spark, data_root, warehouse):
    data_dir = str(data_root / "sf0.01")
    segments = returns.investor_segments(spark, data_dir, warehouse).toPandas()
    allocation = SqlResults(data_dir)["sector_allocation"].to_pandas()
    amounts = allocation.query("node_level == 'sector' and amount_eur > 0").pivot_table(
        "amount_eur", "investor_id", "sector", fill_value=0
    )
    weights = amounts.div(amounts.sum(axis=1), axis=0)
    segments = segments.set_index("investor_id", verify_integrity=True).sort_index()
    assert list(segments.index) == list(weights.index)

    centroids = weights.groupby(segments.segment).mean()
    distances = np.linalg.norm(weights.values[:, None] - centroids.values[None], axis=2)
    assert list(centroids.index) == list(range(5))
    assert segments.distance.values == approx(
        distances[range(len(segments)), segments.segment]
    )
    assert np.mean(distances.argmin(axis=1) == segments.segment) >= 0.95
    assert (segments.distance**2).sum() <= 0.8 * (
        (weights - weights.mean()) ** 2
    ).values.sum()
    for row in TableStore(spark, warehouse).published("segment_profiles").collect():
        assert row.investors == (segments.segment == row.segment).sum()
        assert row.mean_weight == approx(centroids.loc[row.segment, row.sector])


def test_segments_do_not_depend_on_partitioning(spark):
    amounts_df = spark.range(600).selectExpr(
        "id DIV 3 AS investor_id",
        "string(id * 5 % 11) AS sector",
        "double(id % 13 + 1) AS cents",
    )
    first_df, second_df = (
        peers.segment_investors(amounts_df.repartition(n)) for n in (1, 7)
    )
    assert values(first_df, "investor_id", "segment") == values(
        second_df, "investor_id", "segment"
    )


def test_holdout_accuracy_beats_majority_class_baseline(spark, data_root, warehouse):
    predictions = companies.sector_inference(
        spark, str(data_root / "sf0.1"), warehouse
    ).toPandas()
    labelled = predictions.dropna(subset="known_sector")
    accuracy = (labelled.known_sector == labelled.predicted_sector).mean()
    baseline = labelled.known_sector.value_counts(normalize=True).max()
    assert len(labelled) >= 200
    assert accuracy >= baseline + 0.6
    assert predictions.confidence.between(0, 1).all()
    report = TableStore(spark, warehouse).published("sector_model_accuracy").first()
    assert tuple(report) == approx((len(labelled), accuracy, baseline))


def test_sector_prediction_has_no_label_leakage(spark, make_tables, warehouse):
    def make_company(ticker: str, sector: str | None, beta: float) -> dict:
        document = {"General": {"GicSector": sector}, "Technicals": {"Beta": beta}}
        return {"ticker": ticker, "body": json.dumps(document)}

    rng = Random(1)
    training_docs = [
        make_company(f"T{n}", "LH"[n % 2], rng.gauss(1 + n % 2, 0.1)) for n in range(20)
    ]
    predictions = set()
    for label in ("H", "Unique", None):
        data_dir = make_tables(
            fundamentals_docs=[*training_docs, make_company("X", label, 1.3)]
        )
        row = (
            companies.sector_inference(spark, data_dir, warehouse)
            .where("ticker = 'X'")
            .first()
        )
        predictions.add((row.predicted_sector, row.confidence))
    assert [sector for sector, _ in predictions] == ["L"]

    unseen_df = spark.createDataFrame(
        [("N", None, "company", 0.0), ("N", None, "figure Beta", math.log(201))],
        "ticker string, known_sector string, feature string, value double",
    )
    model_df = TableStore(spark, warehouse).published("sector_model")
    assert sector_model.predict(model_df, unseen_df).first().predicted_sector == "H"


# All addresses below are synthetic.
PLACES = [
    ("Exact Road, 1, 11111, Alby, Freedonia", 1),
    ("MÄKIKATU, 2, 22222, ALBY, Freedonia", 2),
    ("Harbour Park W., 3, Alby, Freedonia", 3),
    ("4, Granite Lane, 33333, Corwick, XY, Freedonia", 4),
    ("QX1 2AB, Corwick, , Sylvania", 5),
    ("Long Parade, 10500, 55555, Farview, Freedonia", 6),
    ("Long Parade, 55555, 10500, Farview, Freedonia", 8),
    ("Date Line, 1, 44444, Edge, Oceana", 179),
    ("Date Line, 2, 44444, Edge, Oceana", -177),
]
FUZZY_MATCHES = {
    "Makikatu 2, Alby, Freedonia, 22222": ("house", 2),
    "3 Harbour Park Way, Floor 9, Alby, XY, Freedonia, 99999": ("house", 3),
    "4 Granite La., Corwick, XY, Freedonia, 99999": ("house", 4),
    "4 Grnaite Lane, Corwick, XY, Freedonia, 99999": ("house", 4),
    "10500 Long Parade, Farview, XY, Freedonia, 99999": ("house", 6),
    "PO Box 1, Nowhere, Freedonia, 10500": ("postal_code", 8),
    "90 Granite Lane, Corwick, Freedonia, 99999": ("street", 4),
    "4 Granite Avenue, Corwick, Freedonia, 99999": ("city", 4),
    "PO Box 5, Elsewhere, Sylvania, qx12ab": ("postal_code", 5),
    "Alby, Freedonia": ("city", 2),
    "Edge": ("city_name", -179),
    "Corwick": (None, None),
    "Makikatu 2, Alby, Sylvania, 22222": (None, None),
    "": (None, None),
}


@pytest.fixture(scope="module")
def loosely_located(spark, make_tables) -> dict[str, tuple]:
    addresses = ["Exact Road 1, Alby, Freedonia, 11111", *FUZZY_MATCHES]
    data_dir = make_tables(
        gazetteer=[
            {"address": address, "lon": lon, "lat": 60} for address, lon in PLACES
        ],
        fundamentals_docs=[
            {"ticker": f"T{i}", "body": json.dumps({"General": {"Address": address}})}
            for i, address in enumerate(addresses)
        ],
    )
    rows = companies.address_fuzzy_geocode(spark, data_dir).collect()
    return {row.address: (row.match_level, row.lon) for row in rows}


def test_fuzzy_geocode_excludes_exact_matches(loosely_located):
    assert loosely_located.keys() == FUZZY_MATCHES.keys()


@pytest.mark.parametrize("address", FUZZY_MATCHES)
def test_fuzzy_geocode_returns_expected_match(loosely_located, address):
    assert loosely_located[address] == FUZZY_MATCHES[address]


def test_fuzzy_geocode_tolerates_case_and_accent_changes(spark, data_root, make_tables):
    data_dir = data_root / "sf0.1"
    table_names = ("fundamentals_docs", "ticker_lookups", "gazetteer")
    tables = {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in table_names
    }
    for place in tables["gazetteer"]:
        place["address"] = place["address"].upper().replace("Ä", "A")
    expected = (
        companies.address_geocode(spark, str(data_dir))
        .toPandas()
        .dropna()
        .set_index("ticker")
    )
    actual = companies.address_fuzzy_geocode(spark, make_tables(**tables)).toPandas()
    actual = actual.set_index("ticker").loc[expected.index]
    error_degrees = np.hypot(actual.lon - expected.lon, actual.lat - expected.lat)
    assert len(expected) > 100
    assert (error_degrees < 0.1).mean() >= 0.95
