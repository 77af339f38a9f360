"""Approximate quantiles and distinct counts within their error bounds."""

import math
import os

import pytest
from conftest import data_root

from imobi.functions.expressions import bedroom_band
from imobi.plans import reports as R
from imobi.sources.tables import read_listings


def _rank_ok(values, answer, q, slack=0.01):
    """True when ``answer`` is a value whose ascending rank (1-based, any of
    its occurrences) lies within ``slack * n`` of ceil(q * n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == answer]
    return bool(ranks) and any(abs(r - target) <= slack * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_rank_bound(spark, folder):
    listings = read_listings(spark, os.path.join(data_root(), folder))
    pdf = listings.select("city", "price").toPandas()
    priced = pdf[pdf.price.notna()]
    got = R.approx_median_price_by_city(listings).toPandas()
    assert len(got) == priced.city.fillna("<null>").nunique()
    for row in got.itertuples():
        vals = priced[priced.city.isna()].price if row.city is None else priced[priced.city == row.city].price
        assert row.priced_listings == len(vals)
        assert _rank_ok(list(vals), row.median_price, 0.5)
        if len(vals) < 100:
            assert row.median_price == sorted(vals)[math.ceil(len(vals) / 2) - 1]


def test_quartiles_rank_bound(spark, sf001):
    listings = read_listings(spark, sf001)
    pdf = listings.select(bedroom_band().alias("band"), "price").toPandas()
    got = R.approx_price_quartiles_by_bedroom_band(listings).collect()
    assert {r.bedroom_band for r in got} == set(pdf[pdf.price.notna()].band)
    for r in got:
        vals = list(pdf[(pdf.band == r.bedroom_band) & pdf.price.notna()].price)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert _rank_ok(vals, v, q)
        assert r.p25 <= r.p50 <= r.p75 <= r.p90


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_within_five_percent(spark, folder):
    listings = read_listings(spark, os.path.join(data_root(), folder))
    pdf = listings.select("city", "district", "source", "listing_id").toPandas()
    got = R.approx_distinct_districts_by_city(listings).toPandas()
    exact = pdf.assign(city=pdf.city.fillna("<null>")).groupby("city").district.nunique()
    assert len(got) == len(exact)
    for row in got.itertuples():
        e = exact["<null>" if row.city is None else row.city]
        assert abs(row.districts - e) <= 0.05 * e + 0.5
        assert (row.districts == 0) == (e == 0)
    src = R.approx_distinct_listings_by_source(listings).toPandas()
    for row in src.itertuples():
        part = pdf[pdf.source == row.source]
        assert row.rows == len(part)
        e = part.listing_id.nunique()
        assert abs(row.distinct_listings - e) <= 0.05 * e + 0.5
        assert row.distinct_listings <= row.rows


def test_mean_absolute_deviation_brute_force(spark, sf001):
    listings = read_listings(spark, sf001)
    pdf = listings.select(bedroom_band().alias("band"), "price").toPandas()
    got = {r.bedroom_band: r for r in R.mean_absolute_deviation_by_bedroom_band(listings).collect()}
    for band, g in pdf.groupby("band"):
        p = g.price.dropna()
        m = p.mean()
        assert got[band].mean_price == pytest.approx(round(m, 2), abs=0.011)
        assert got[band].mean_abs_deviation == pytest.approx((p - m).abs().mean(), abs=0.011)


