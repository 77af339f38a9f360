"""Place names, shared properties and price estimates against plain Python."""

import math
import os

import numpy as np
import pytest
from conftest import data_root

from imobi import schema as S
from imobi.operators import places as P
from imobi.sources.tables import read_listings


def made_up_rows(spark, rows):
    """Made-up listings from (listing_id, city, district, area_m2, price)."""
    return spark.createDataFrame([(i, city, district, area, 2, 1, 2000, 3.0, price, None, None, "feed", None)
                                  for i, city, district, area, price in rows], S.LISTINGS_SCHEMA)


def test_spellings_of_a_place(spark):
    decomposed = "São Paulo"
    rows = [(1, "São Paulo", "B", 1.0, 1.0), (2, decomposed, " b", 1.0, 1.0), (3, "SAO PAULO ", None, 1.0, 1.0),
            (4, "Sao  Paulo", "b", 1.0, 1.0), (5, None, "b", 1.0, 1.0), (6, " ", "", 1.0, 1.0)]
    got = {r.listing_id: (r.city, r.district) for r in P.with_standard_places(made_up_rows(spark, rows)).collect()}
    assert got == {1: ("São Paulo", "b"), 2: ("São Paulo", "b"), 3: ("São Paulo", None),
                   4: ("Sao  Paulo", "b"), 5: (None, "b"), 6: ("", "")}


def test_shared_properties_chain(spark):
    rows = [(5, "A", "x", 50.0, 1.0), (3, "á", "X ", 50.0, 9.0), (3, "A", "y", 60.0, 1.0), (8, "a", "y", 60.0, 1.0),
            (8, "a", "y", 60.0, 1.0), (9, "a", None, 60.0, 1.0), (10, "a", "z", 60.0, 1.0), (10, "a", "z", 60.0, 2.0)]
    got = sorted(tuple(r) for r in P.same_properties(made_up_rows(spark, rows)).collect())
    assert got == [(3, 3, 3), (5, 3, 3), (8, 3, 3)]
    assert P.same_properties(made_up_rows(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_estimates_match_least_squares(spark, folder):
    listings = read_listings(spark, os.path.join(data_root(), folder))
    complete = [r for r in listings.collect() if r.city is not None and (r.area_m2 or 0) > 0
                and None not in (r.bedrooms, r.bathrooms, r.year_built, r.distance_km)]
    fitted = [r for r in complete if r.price is not None and r.price > 0]
    cities = {k: i for i, k in enumerate(sorted({P.place_key(r.city) for r in fitted}))}

    def features(r):
        constants = np.zeros(len(cities))
        constants[cities[P.place_key(r.city)]] = 1
        return [math.log(r.area_m2), r.bedrooms, r.bathrooms, r.year_built - 2000, r.distance_km, *constants]

    solution = np.linalg.lstsq(np.array([features(r) for r in fitted]), np.log([r.price for r in fitted]), rcond=None)[0]
    want = sorted((r.listing_id, r.listed_at, math.exp(np.dot(features(r), solution)))
                  for r in complete if r.price is None and P.place_key(r.city) in cities)
    got = sorted(tuple(r) for r in P.missing_prices(listings).collect())
    assert len(want) > 0 and [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], rel=1e-6)


def test_price_estimates_without_prices_or_variety(spark):
    assert P.missing_prices(made_up_rows(spark, [])).count() == 0
    assert P.missing_prices(made_up_rows(spark, [(1, "A", "x", 50.0, None)])).count() == 0
    alike = [(1, "A", "x", 50.0, 100.0), (2, "a", "x", 50.0, 100.0), (3, "Á", "x", 50.0, None)]
    assert [r.estimated_price for r in P.missing_prices(made_up_rows(spark, alike)).collect()] == [pytest.approx(100.0)]
