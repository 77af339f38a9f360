"""Laws the reports must keep on any input, checked on generated tables.

Rows are drawn with nulls, repeated rows and values sitting exactly on the
thresholds, so the edge cases are exercised every time.
"""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from imobi import schema as S
from imobi.plans import reports as R

T0 = dt.datetime(2025, 1, 1)

cities = st.sampled_from(["São Paulo", "São Paulo", "Curitiba", " Curitiba", None])
districts = st.sampled_from(["Centro", "Zona Sul", None])
prices = st.one_of(st.none(), st.sampled_from([500000.0, 800000.0, 1000000.0, 1200000.0]),
                   st.integers(1, 3000).map(lambda k: k * 1000.0))
distances = st.one_of(st.none(), st.sampled_from([0.0, 5.0]), st.integers(0, 300).map(lambda k: k / 10))
areas = st.one_of(st.none(), st.sampled_from([0.0, 100.0]), st.integers(20, 400).map(float))
rooms = st.one_of(st.none(), st.integers(0, 7))

row = st.tuples(st.integers(1, 30), cities, districts, areas, rooms, rooms,
                st.one_of(st.none(), st.integers(1950, 2026)), distances, prices)
tables = st.lists(row, min_size=0, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda extra: rows + extra)
    if rows else st.just(rows))

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def frame(spark, rows):
    full = [(i, c, d, a, b, ba, y, km, p, "casa", T0, "feed", "") for (i, c, d, a, b, ba, y, km, p) in rows]
    return spark.createDataFrame(full, S.LISTINGS_SCHEMA)


@SETTINGS
@given(rows=tables)
def test_counts_partition_the_input(spark, rows):
    df = frame(spark, rows)
    n = len(rows)
    with_city = sum(1 for r in rows if r[1] is not None)
    assert sum(r.listing_count for r in R.listing_count_by_city(df).collect()) == with_city
    assert sum(r.listings for r in R.city_price_profile(df).collect()) == n
    zones = [r.zone for r in R.listing_zone_labels(df).collect()]
    on_edge = sum(1 for r in rows if r[7] is None or r[7] == 5.0)
    assert len(zones) + on_edge == n
    priced_with_city = sum(1 for r in rows if r[8] is not None and r[1] is not None)
    assert sum(r.listing_count for r in R.price_band_counts(df).collect()) == priced_with_city


@SETTINGS
@given(rows=tables)
def test_statistics_are_ordered(spark, rows):
    df = frame(spark, rows)
    for r in R.price_by_bedroom_band(df).collect():
        if r.mean_price is not None:
            assert r.min_price <= r.mean_price <= r.max_price
    for r in R.price_band_share_by_city(df).collect():
        assert math.isclose(r.below_share + r.within_share + r.above_share, 1.0, rel_tol=1e-9)
    for r in R.approx_price_quartiles_by_bedroom_band(df).collect():
        assert r.p25 <= r.p50 <= r.p75 <= r.p90
    for r in R.approx_distinct_listings_by_source(df).collect():
        assert r.distinct_listings <= r.rows


@SETTINGS
@given(rows=tables)
def test_locations_and_latest_rows(spark, rows):
    df = frame(spark, rows)
    labels = [r.location for r in R.listing_locations(df).collect()]
    assert len(labels) == len(rows) and all(label is not None for label in labels)
    latest = R.latest_listing_rows(df).collect()
    assert len(latest) == len({r[0] for r in rows})
    dup = R.duplicate_listing_rows(df).collect()
    repeated = {}
    for r in rows:
        repeated[r] = repeated.get(r, 0) + 1
    assert sorted(d.copies for d in dup) == sorted(c for c in repeated.values() if c > 1)


@pytest.mark.parametrize("k", [1, 3])
def test_top_per_city_ranks_are_dense(spark, k):
    rows = [(i, "A" if i % 3 else None, "x", 50.0, 1, 1, 2000, 1.0, float(i % 4) * 1000)
            for i in range(1, 20)]
    ranked = R.top_listings_per_city(frame(spark, rows), k).collect()
    for city in {r.city for r in ranked}:
        assert sorted(r.rank for r in ranked if r.city == city) == list(range(1, k + 1))
