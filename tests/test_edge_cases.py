"""Edge cases of the market reports on a ten-row table built here.

The rows sit on every threshold (area 100, distance 5, prices 500,000,
800,000, 1,000,000 and 1,200,000, year 2015) and carry nulls in the tested
columns.  The values are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.functions.expressions import round_half_even
from imobi.plans import reports as R

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)

# id, city, district, area, bedrooms, bathrooms, year, distance, price
EDGE_ROWS = [
    (1, "São Paulo", "Centro", 100.0, 2, 3, 2016, 4.9, 1500000.0),
    (2, "São Paulo", "Centro", 101.0, 3, 2, 2015, 5.0, 1300000.0),
    (3, "São Paulo", "Zona Sul", 150.0, 4, 3, 2020, 5.1, 1200000.0),
    (4, "São Paulo", "Zona Sul", 200.0, 5, 4, 2020, 1.0, 1000000.0),
    (5, "Curitiba", "Centro", 50.0, 1, 1, 1990, 10.0, 499999.0),
    (6, "Curitiba", "Centro", 60.0, 0, 1, 1995, 12.0, 500000.0),
    (7, "Curitiba", "Zona Sul", 90.0, None, 3, 2000, 2.0, 800000.0),
    (8, "Curitiba", None, 95.0, 3, 2, 2005, None, 800001.0),
    (9, None, "Centro", 120.0, 2, 1, 2021, 7.0, 1250000.0),
    (10, None, None, 80.0, 4, 2, 2010, 8.0, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, c, d, a, b, ba, y, km, p, "apartamento", T0, "portal_a", "")
            for (i, c, d, a, b, ba, y, km, p) in EDGE_ROWS]
    return spark.createDataFrame(rows, S.LISTINGS_SCHEMA)


def ids(df):
    return [r.listing_id for r in df.collect()]


def as_map(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_strict_bounds_large_expensive(edge):
    assert sorted(ids(R.large_expensive_listings(edge))) == [2, 3, 9]


def test_null_city_counts_zero_and_no_zero_fill(edge):
    counts = as_map(R.large_expensive_by_city(edge), "city", "listing_count")
    assert counts == {"São Paulo": (2,), None: (0,)}


def test_price_summary_ignores_null(edge):
    row = R.price_summary(edge).first()
    assert row.mean_price == pytest.approx(983333.33, abs=0.01)
    assert row.stddev_price == 357071.53


def test_zone_split_drops_exact_threshold_and_null(edge):
    zones = {r.listing_id: r.zone for r in R.listing_zone_labels(edge).collect()}
    assert sorted(k for k, v in zones.items() if v == "near") == [1, 4, 7]
    assert sorted(k for k, v in zones.items() if v == "far") == [3, 5, 6, 9, 10]
    assert 2 not in zones and 8 not in zones


def test_price_by_center_zone(edge):
    got = {(r.zone, r.city): (r.mean_price, r.stddev_price)
           for r in R.price_by_center_zone(edge).collect()}
    assert got[("near", "São Paulo")][0] == 1250000
    assert got[("near", "São Paulo")][1] == pytest.approx(353553.39, abs=0.01)
    assert got[("near", "Curitiba")] == (800000, None)
    assert got[("far", "São Paulo")] == (1200000, None)
    assert got[("far", "Curitiba")][0] == 499999.5
    assert got[("far", "Curitiba")][1] == pytest.approx(0.71, abs=0.01)
    assert got[("far", None)] == (1250000, None)
    assert len(got) == 5


def test_mid_price_inclusive(edge):
    assert sorted(ids(R.mid_price_listings(edge))) == [6, 7]


def test_price_band_counts(edge):
    got = {(r.price_band, r.city): r.listing_count for r in R.price_band_counts(edge).collect()}
    assert got == {("below", "Curitiba"): 1, ("within", "Curitiba"): 2,
                   ("above", "São Paulo"): 4, ("above", "Curitiba"): 1, ("above", None): 0}


def test_bedrooms_summary(edge):
    row = R.bedrooms_summary(edge).first()
    assert row.mean_bedrooms == pytest.approx(2.6667, abs=1e-3)
    assert row.stddev_bedrooms == 1.58


def test_recent_premium_order(edge):
    assert ids(R.recent_premium_listings(edge)) == [1, 9]


def test_recent_premium_by_location_skips_nulls(edge):
    got = as_map(R.recent_premium_by_location(edge), "location", "listing_count")
    assert got == {"São Paulo, Centro": (1,), "Centro": (1,)}


def test_multi_bath_order_nulls_last(edge):
    assert ids(R.multi_bath_listings(edge)) == [4, 3, 1, 7]


def test_multi_bath_price_by_city(edge):
    got = as_map(R.multi_bath_price_by_city(edge), "city", "mean_price", "stddev_price")
    assert got["São Paulo"][0] == pytest.approx(1233333.33, abs=0.01)
    assert got["São Paulo"][1] == pytest.approx(251661.15, abs=0.01)
    assert got["Curitiba"] == (800000, None)


def test_area_summary_rounds_only_deviation(edge):
    row = R.area_summary(edge).first()
    assert row.mean_area == 104.6
    assert row.stddev_area == 43.86


def test_location_extremes(edge):
    rows = R.location_price_extremes(edge).collect()
    priciest = [(r.location, r.mean_price) for r in rows if r.series == "priciest"]
    cheapest = [(r.location, r.mean_price) for r in rows if r.series == "cheapest"]
    assert sorted(priciest, key=lambda x: -x[1]) == [
        ("São Paulo, Centro", 1400000), ("Centro", 1250000), ("São Paulo, Zona Sul", 1100000),
        ("Curitiba", 800001), ("Curitiba, Zona Sul", 800000)]
    assert set(cheapest) == {("", None), ("Curitiba, Centro", 499999.5),
                             ("Curitiba, Zona Sul", 800000), ("Curitiba", 800001),
                             ("São Paulo, Zona Sul", 1100000)}


def test_bedroom_bands_zero_and_null(edge):
    bands = {r.listing_id: r.bedroom_band for r in R.listing_bedroom_bands(edge).collect()}
    assert bands[6] == "1-2"
    assert bands[7] == "4+"
    assert bands[4] == "4+"
    got = {r.bedroom_band: (r.mean_price, r.min_price, r.max_price, r.stddev_price)
           for r in R.price_by_bedroom_band(edge).collect()}
    assert got == {"1-2": (937499.75, 499999.0, 1500000.0, 515388.49),
                   "3-4": (1100000.33, 800001.0, 1300000.0, 264574.56),
                   "4+": (900000.0, 800000.0, 1000000.0, 141421.36)}


def test_price_by_district_merges_cities(edge):
    rows = [(r.district, r.mean_price) for r in R.price_by_district(edge).collect()]
    assert rows[0][0] == "Centro" and rows[0][1] == pytest.approx(1009999.8)
    assert rows[1] == ("Zona Sul", 1000000)
    assert rows[2] == (None, 800001)


def test_round_half_even_on_decimal_form(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (1.015,), (2.665,), (2.675,)], "x double")
    got = [r.y for r in df.select(round_half_even(F.col("x"), 2).alias("y")).collect()]
    assert got == [0.12, 0.14, 1.02, 2.66, 2.68]


def test_empty_input_gives_one_null_row(spark):
    empty = spark.createDataFrame([], S.LISTINGS_SCHEMA)
    row = R.price_summary(empty).collect()
    assert len(row) == 1 and row[0].mean_price is None and row[0].stddev_price is None


def test_single_price_has_null_deviation(spark):
    one = spark.createDataFrame([(1, "A", "B", 1.0, 1, 1, 2000, 1.0, 5.0, "casa", T0, "s", "")],
                                S.LISTINGS_SCHEMA)
    row = R.price_summary(one).first()
    assert row.mean_price == 5.0 and row.stddev_price is None
