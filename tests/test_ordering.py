"""Sorted reports keep their order; equal sort keys may come in any order."""

import math

from imobi.plans import reports as R
from imobi.sources.tables import read_listings


def _key_desc_nulls_last(v):
    return (1, 0) if v is None or (isinstance(v, float) and math.isnan(v)) else (0, -v)


def test_listings_by_price_order(spark, odd_dir):
    rows = R.listings_by_price(read_listings(spark, odd_dir)).collect()
    keys = [(_key_desc_nulls_last(r.price), r.listing_id) for r in rows]
    assert keys == sorted(keys)


def test_multi_bath_order(spark, odd_dir):
    rows = R.multi_bath_listings(read_listings(spark, odd_dir)).collect()
    keys = [(_key_desc_nulls_last(r.bedrooms), r.listing_id) for r in rows]
    assert keys == sorted(keys)
    assert all(r.bathrooms >= 3 for r in rows)


def test_recent_premium_order(spark, odd_dir):
    rows = R.recent_premium_listings(read_listings(spark, odd_dir)).collect()
    keys = [(-r.price, r.listing_id) for r in rows]
    assert keys == sorted(keys)


def test_price_by_bedroom_band_sorted(spark, sf001):
    bands = [r.bedroom_band for r in R.price_by_bedroom_band(read_listings(spark, sf001)).collect()]
    assert bands == sorted(bands)


def test_location_extremes_series_ascending(spark, sf001):
    from imobi.plans.series import location_extremes_series

    rows = location_extremes_series(read_listings(spark, sf001)).collect()
    for series in ("cheapest", "priciest"):
        vals = [r.value for r in rows if r.series == series]
        assert len(vals) == 5
        assert vals == sorted(vals, key=lambda v: (v is not None, v))
