"""The price index against one least-squares fit with a column per listing and month."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from imobi.operators.places import with_standard_places
from imobi.operators.price_index import price_index
from imobi.sources.tables import read_listing_events, read_listings


def fitted(listings, events):
    """Index per city and month from rows with standard city names."""
    latest = {}
    for r in listings:
        if r.city is not None:
            old = latest.get(r.listing_id)
            if old is None or (r.listed_at, ) > (old[0], ) or r.listed_at == old[0] and r.city < old[1]:
                latest[r.listing_id] = (r.listed_at, r.city)
    prices = {(r.listing_id, r.listed_at, r.price) for r in listings} | {
        (r.listing_id, r.event_time, r.price) for r in events if r.kind != "delisted"}
    by_city = defaultdict(list)
    for listing, at, price in prices:
        if price is not None and price > 0 and listing in latest:
            by_city[latest[listing][1]].append((listing, at.strftime("%Y-%m"), np.log(price)))
    index = {}
    for city, rows in by_city.items():
        months_of = defaultdict(set)
        for listing, month, _ in rows:
            months_of[listing].add(month)
        rows = [r for r in rows if len(months_of[r[0]]) > 1]
        months, ids = sorted({m for _, m, _ in rows}), sorted({i for i, _, _ in rows})
        design = np.zeros((len(rows), len(ids) + len(months)))
        for n, (listing, month, _) in enumerate(rows):
            design[n, ids.index(listing)] = design[n, len(ids) + months.index(month)] = 1
        if not rows:
            continue
        effects = np.linalg.lstsq(design, np.array([p for *_, p in rows]), rcond=None)[0][len(ids):]
        base = {m: m for m in months}
        for _ in months:
            for own in months_of.values():
                if len(own) > 1:
                    least = min(base[m] for m in own)
                    base.update({m: least for m in own})
        for month, effect in zip(months, effects):
            index[city, month] = (base[month], 100 * np.exp(effect - effects[months.index(base[month])]))
    return index


def check(listings, events):
    want = fitted(with_standard_places(listings).collect(), events.collect())
    got = {(r.city, r.month): (r.base_month, r.price_index) for r in price_index(listings, events).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    assert all(got[k][0] == want[k][0] and np.isclose(got[k][1], want[k][1], rtol=1e-6) for k in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_prices(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    check(read_listings(spark, data_dir), read_listing_events(spark, data_dir))


def test_unconnected_months_have_their_own_base(spark):
    """Made-up prices: two groups of months without a common listing, and one busy listing."""
    rows = [(1, 1, 100.0), (1, 3, 110.0), (2, 3, 50.0), (2, 5, 60.0), (3, 2, 10.0), (3, 4, 20.0), (4, 7, 5.0), (5, 1, None), (5, 2, 0.0)]
    rows += [(6, 1 + n % 5 // 2 * 2, 100.0 + n) for n in range(300)]
    made = [(i, dt.datetime(2024, month, 1 + n % 27, n % 24), price, " Town" if n % 2 else "town", "d") for n, (i, month, price) in enumerate(rows)]
    listings = spark.createDataFrame(made, "listing_id long, listed_at timestamp, price double, city string, district string")
    events = listings.limit(0).select("listing_id", F.col("listed_at").alias("event_time"), "price", F.lit("listed").alias("kind"))
    check(listings, events)
    assert {r.base_month for r in price_index(listings, events).collect()} == {"2024-01", "2024-02"}
    assert price_index(listings.limit(0), events).count() == 0
