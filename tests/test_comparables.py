"""The most similar listings against comparing every pair of a city."""

import os
import random
from collections import defaultdict

import pytest
from conftest import data_root, shuffled_rows
from pyspark.sql import functions as F

from imobi.operators import comparables
from imobi.operators.comparables import ATTRIBUTES, comparable_listings
from imobi.operators.places import place_key
from imobi.sources.tables import read_listings


def compared(rows, count=5):
    """All pairs, from listings rows."""
    def key(row):
        return [(x is not None, x) for x in (row.listed_at, row.price, row.city, *[row[name] for name in ATTRIBUTES])]

    latest = {}
    for row in rows:
        if row.listing_id not in latest or key(row) > key(latest[row.listing_id]):
            latest[row.listing_id] = row
    cities = defaultdict(list)
    for row in latest.values():
        if None not in (row.city, *[row[name] for name in ATTRIBUTES]):
            cities[place_key(row.city)].append(row)
    found = {}
    for own in cities.values():
        for a in own:
            others = sorted((round(abs(a.area_m2 - b.area_m2) / 10 + abs(a.bedrooms - b.bedrooms) + abs(a.bathrooms - b.bathrooms)
                                   + abs(a.distance_km - b.distance_km), 6), b.listing_id, b.price)
                            for b in own if b is not a and b.price is not None and b.price > 0)
            for rank, (difference, other, price) in enumerate(others[:count], 1):
                found[a.listing_id, rank] = (other, difference, price)
    return found


def check(listings):
    rows = comparable_listings(listings).collect()
    got = {(r.listing_id, r["rank"]): (r.comparable_id, r.difference, r.comparable_price) for r in rows}
    assert len(got) == len(rows)
    assert got == compared(listings.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_listings(spark, folder):
    check(read_listings(spark, os.path.join(data_root(), folder)))


def test_many_equal_listings_and_lone_ones(spark):
    """Made-up listings: one property offered 400 times, an outlier, a city of three, and nulls."""
    draw = random.Random(9)
    rows = [(i, "Big", 100.0, 2, 1, 5.0, 1000.0 + i % 7) for i in range(400)]
    rows += [(1000 + i, draw.choice(["Big", "big ", "Bíg"]), draw.choice([60.5, 80.0, 120.3]), draw.randrange(4), draw.randrange(3), draw.random() * 20,
              draw.choice([None, 0.0, 5.0, 9.0])) for i in range(250)]
    rows += [(2000, "Big", 90000.0, 2, 1, 5.0, 7.0), (2001, "Tiny", 50.0, 1, 1, 1.0, 7.0), (2002, "Tiny", 50.0, 1, 1, 1.0, None),
             (2003, "Tiny", 70.0, 1, 1, 1.0, 8.0), (2004, None, 70.0, 1, 1, 1.0, 8.0), (2005, "Alone", 70.0, 1, 1, 1.0, 8.0), (2006, "Big", None, 1, 1, 1.0, 8.0)]
    listings = spark.createDataFrame(rows + rows[:5], "listing_id long, city string, area_m2 double, bedrooms int, bathrooms int, distance_km double, price double")
    listings = listings.withColumn("listed_at", F.lit("2024-01-01").cast("timestamp"))
    check(listings)
    assert comparable_listings(listings.limit(0)).count() == 0


def made_up(spark, rows):
    listings = spark.createDataFrame(rows, "listing_id long, city string, area_m2 double, bedrooms int, bathrooms int, distance_km double, price double")
    return listings.withColumn("listed_at", F.lit("2024-01-01").cast("timestamp"))


def test_comparables_across_many_tiles(spark, monkeypatch):
    """Made-up listings: a dense and a sparse part, few values of some attributes, and many without a price."""
    monkeypatch.setattr(comparables, "TILE_POINTS", 6)
    draw = random.Random(4)
    rows = [(i, draw.choice("AAB"), draw.choice([50.0, 60.0, 60.0 + draw.randrange(9), draw.random() * 900]), draw.randrange(5), draw.randrange(3),
             draw.choice([1.0, 2.0, draw.random() * 30]), draw.choice([None, 0.0, 7.0])) for i in range(900)]
    check(made_up(spark, rows))


def test_a_far_listing_adds_no_rounds(spark):
    """Made-up listings: however far one lies from the others, all are found in the same number of jobs."""
    def jobs(farthest):
        rows = [(i, "A", 50.0 + i % 17, i % 4, 1, i / 10, 7.0) for i in range(200)] + [(200, "A", farthest, 1, 1, 1.0, 7.0)]
        group = f"comparables-{farthest}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert comparable_listings(made_up(spark, rows)).count() == 5 * 201
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert 0 < jobs(9e7) <= jobs(70.0) + 3


def test_lists_within_one_tile_stay_there(spark):
    """Made-up listings, all different: once compared, neither they nor their comparables are shuffled again."""
    rows = [(i, "A", 50.0 + i % 17, i % 4, 1, i / 10, 7.0) for i in range(200)]
    assert shuffled_rows(comparable_listings(made_up(spark, rows))) <= len(rows)


def test_points_with_about_as_many_listings_as_they_name(spark):
    """Made-up listings: properties offered 1 to 9 times, some without a price, and zeros of either sign."""
    rows = [(100 * n + i, "A", 50.0 + 3 * n, 2, 1, -0.0 if i % 2 else 0.0, None if i % 3 == 2 else 7.0) for n in range(1, 10) for i in range(n)]
    check(made_up(spark, rows))
