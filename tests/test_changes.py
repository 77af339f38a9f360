"""Listing state from the change feed, checked against a brute-force fold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from brute import fold_state, spells

from imobi import schema as S
from imobi.operators import changes as C
from imobi.plans.state import upsert_into
from imobi.sources.tables import read_listing_events, read_listings

T = dt.datetime(2025, 3, 1)


def ev(event_id, listing_id, kind, hours, price=None, city=None, ingest_hours=None, area=None):
    t = T + dt.timedelta(hours=hours)
    ing = T + dt.timedelta(hours=ingest_hours if ingest_hours is not None else hours)
    return (event_id, listing_id, kind, t, ing, price, city, None, area, None, None, None, None)


# A made-up feed: a redelivered event, a late price change older than the
# latest one, a relisting after a delisting, and an event_time tie.
FEED = [
    ev(1, 100, "listed", 0, 500000.0, "Rio", area=80.0),
    ev(1, 100, "listed", 0, 500000.0, "Rio", area=80.0),
    ev(2, 100, "price_changed", 10, 450000.0),
    ev(3, 100, "price_changed", 5, 470000.0, ingest_hours=200),
    ev(4, 100, "delisted", 20),
    ev(5, 100, "listed", 30, 460000.0, "Rio Novo", area=81.0),
    ev(6, 200, "listed", 0, None, "Santos"),
    ev(7, 200, "price_changed", 1, None),
    ev(8, 200, "delisted", 2),
    ev(9, 300, "price_changed", 3, 1.0),
    ev(10, 400, "listed", 4, 0.0, "Lins"),
    ev(11, 400, "price_changed", 4, 10.0),
    ev(12, 400, "delisted", 50),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, S.EVENTS_SCHEMA)


def test_made_up_state(feed):
    got = {r.listing_id: r for r in C.current_state(feed).collect()}
    assert got[100].status == "active" and got[100].price == 460000.0
    assert got[100].city == "Rio Novo" and got[100].area_m2 == 81.0
    assert got[200].status == "delisted" and got[200].price is None and got[200].city == "Santos"
    assert got[300].price == 1.0 and got[300].city is None and got[300].status == "active"
    assert got[400].price == 10.0 and got[400].status == "delisted"


def test_made_up_price_changes(feed):
    got = {r.listing_id: r for r in C.price_changes(feed).collect()}
    assert got[100].changes == 2 and got[100].first_price == 500000.0
    assert got[100].last_price == 460000.0
    assert got[100].change_pct == pytest.approx(-8.0)
    assert got[200].changes == 1 and got[200].first_price is None and got[200].change_pct is None
    assert got[300].change_pct == 0.0
    assert got[400].first_price == 0.0 and got[400].change_pct is None


def test_made_up_spells(feed):
    got = sorted((r.listing_id, r.days_on_market, r.city) for r in C.market_spells(feed).collect())
    assert got == [(100, 20 / 24, "Rio"), (200, 2 / 24, "Santos"), (400, 46 / 24, "Lins")]


def test_made_up_lateness(feed):
    got = {r.kind: (r.events, r.late_events, r.max_delay_hours)
           for r in C.delivery_lateness(feed).collect()}
    assert got["price_changed"] == (5, 1, 195.0)
    assert got["listed"] == (4, 0, 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_matches_brute_force(spark, folder):
    import os

    from conftest import data_root

    events = read_listing_events(spark, os.path.join(data_root(), folder))
    rows = [r.asDict() for r in events.collect()]
    expected = fold_state(rows)
    got = {r.listing_id: tuple(r)[1:] for r in C.current_state(events).collect()}
    assert got == expected
    want_spells = sorted(spells(rows))
    got_spells = sorted(tuple(r) for r in C.market_spells(events).collect())
    assert len(got_spells) == len(want_spells)
    for g, w in zip(got_spells, want_spells):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3]) and g[4] == w[4]


def test_upsert_is_idempotent_and_incremental(spark, sf001, scratch):
    listings = read_listings(spark, sf001)
    events = read_listing_events(spark, sf001)
    table = f"{scratch}/state"
    first = sorted(tuple(r) for r in upsert_into(spark, table, listings, events).collect())
    again = sorted(tuple(r) for r in upsert_into(spark, table, listings, events).collect())
    assert first == again
    one_shot = sorted(tuple(r) for r in C.upsert_state(listings, events).collect())
    assert first == one_shot
    # Merging the feed in two halves gives the same state as merging it at once.
    halves = f"{scratch}/halves"
    early = events.where("event_id % 2 = 0")
    late = events.where("event_id % 2 = 1")
    upsert_into(spark, halves, listings, early)
    split = sorted(tuple(r) for r in upsert_into(spark, halves, listings, late).collect())
    assert split == first


def test_spells_of_a_hot_listing_span_partitions(spark):
    """One listing holds most of the events; its spells cross the range
    partitions of the scan and must still match a sequential replay."""
    import random

    from imobi.operators.scans import _ordered

    rnd = random.Random(7)
    rows, eid = [], 0
    for lid, n in ((5, 3000), (1, 40), (9, 60)):
        for _ in range(n):
            eid += 1
            kind = rnd.choice(["listed", "listed", "price_changed", "delisted"])
            rows.append(ev(eid, lid, kind, rnd.randint(0, 5000), 100.0, f"c{eid % 7}"))
    # Made-up ties on event_time and a redelivered copy.
    rows.append(ev(eid + 1, 5, "delisted", 10))
    rows.append(rows[10])
    events = spark.createDataFrame(rows, S.EVENTS_SCHEMA)
    parts = _ordered(C.distinct_events(events.select(
        "event_id", "listing_id", "kind", "event_time", "city"))).where("listing_id = 5") \
        .select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    want = sorted(spells([r.asDict() for r in events.collect()]))
    got = sorted(tuple(r) for r in C.market_spells(events).collect())
    assert len(got) == len(want) and len(got) > 100
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3]) and g[4] == w[4]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spells_across_small_arrow_batches(spark, folder):
    """Tiny Arrow batches put batch boundaries inside runs and open spells;
    the scan must carry its state across them and still match the replay."""
    import os

    from conftest import data_root

    events = read_listing_events(spark, os.path.join(data_root(), folder))
    want = sorted(spells([r.asDict() for r in events.collect()]))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = sorted(tuple(r) for r in C.market_spells(events).collect())
    finally:
        spark.conf.set(key, before)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3]) and g[4] == w[4]


def listing_row(listing_id, hours, price, city, area=None):
    """A made-up listings row at T + hours."""
    return (listing_id, city, None, area, None, None, None, None, price, None,
            T + dt.timedelta(hours=hours), "feed-a", None)


# Made-up listings rows meeting FEED and extra events: a listing in both
# whose latest row has no price, listings only in the table (a tie on
# listed_at, a latest row without a price), a base row later than the feed,
# and a feed event at the very time of a base row.
LISTING_ROWS = [
    listing_row(100, -2, 490000.0, "Rio", 79.0),
    listing_row(100, -1, None, "Rio", 79.5),
    listing_row(500, 0, 300000.0, "Lins", 50.0),
    listing_row(500, 0, 310000.0, "Lins Velho", 51.0),
    listing_row(600, 0, 200000.0, "Bauru"),
    listing_row(600, 1, None, "Bauru"),
    listing_row(700, 100, 999.0, "Late"),
    listing_row(800, 5, 1000.0, "Base"),
]
EXTRA_EVENTS = [
    ev(90, 700, "listed", 0, 1.0, "Early"),
    ev(91, 700, "delisted", 50),
    ev(99, 800, "price_changed", 5, 2000.0),
]


def test_merge_onto_listings_made_up(spark, scratch):
    listings = spark.createDataFrame(LISTING_ROWS, S.LISTINGS_SCHEMA)
    events = spark.createDataFrame(FEED + EXTRA_EVENTS, S.EVENTS_SCHEMA)
    def at(h):
        return T + dt.timedelta(hours=h)

    want = {
        100: ("active", 460000.0, "Rio Novo", 81.0, at(30)),
        200: ("delisted", None, "Santos", None, at(2)),
        300: ("active", 1.0, None, None, at(3)),
        400: ("delisted", 10.0, "Lins", None, at(50)),
        500: ("active", 310000.0, "Lins Velho", 51.0, at(0)),
        600: ("active", None, "Bauru", None, at(1)),
        700: ("active", 999.0, "Late", None, at(100)),
        800: ("active", 2000.0, "Base", None, at(5)),
    }
    cols = ["listing_id", "status", "price", "city", "area_m2", "updated_at"]
    got = {r[0]: tuple(r[1:]) for r in C.upsert_state(listings, events).select(*cols).collect()}
    assert got == want
    table = f"{scratch}/state"
    first = {r[0]: tuple(r[1:]) for r in
             upsert_into(spark, table, listings, events).select(*cols).collect()}
    assert first == want
    again = {r[0]: tuple(r[1:]) for r in
             upsert_into(spark, table, listings, events).select(*cols).collect()}
    assert again == want


@pytest.mark.parametrize("batch_rows", ["10000", "7"])
def test_relisting_gaps_of_a_hot_listing(spark, batch_rows):
    """Gaps off the market of a listing holding most events, spread over
    range partitions and (with tiny Arrow batches) over batches, against a
    sequential replay."""
    import random

    from brute import gaps

    rnd = random.Random(11)
    rows, eid = [], 0
    for lid, n in ((5, 3000), (1, 40), (9, 60)):
        for _ in range(n):
            eid += 1
            kind = rnd.choice(["listed", "delisted", "delisted", "price_changed"])
            rows.append(ev(eid, lid, kind, rnd.randint(0, 5000), 100.0, f"c{eid % 7}"))
    # A made-up redelivered copy and a tie on event_time.
    rows.append(rows[20])
    rows.append(ev(eid + 1, 5, "listed", 10, 5.0, "tie"))
    events = spark.createDataFrame(rows, S.EVENTS_SCHEMA)
    want = sorted(gaps([r.asDict() for r in events.collect()]))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, batch_rows)
    try:
        got = sorted(tuple(r) for r in C.relisting_gaps(events).collect())
    finally:
        spark.conf.set(key, before)
    assert len(got) == len(want) and len(got) > 100
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3]) and g[4] == w[4]


def test_later_merges_take_new_and_reposted_listings(spark, scratch):
    """Made-up listings added and posted again between merges give the state
    of one full rebuild, and a merge writes only the listings it changed."""
    import glob

    steps = [
        ([listing_row(1, 0, 100.0, "Rio"), listing_row(2, 0, 50.0, "Bauru")], [ev(1, 1, "price_changed", 2, 90.0)]),
        # Listing 3 is new; listing 2 is posted again without a price.
        ([listing_row(2, 5, None, "Bauru"), listing_row(3, 1, 70.0, "Lins")], []),
        ([listing_row(1, 9, 120.0, "Rio Novo")], [ev(2, 3, "delisted", 8), ev(1, 1, "price_changed", 2, 90.0)]),
        ([listing_row(1, 9, 120.0, "Rio Novo")], [ev(2, 3, "delisted", 8)]),
    ]
    rows, events = [], []
    for new_rows, new_events in steps:
        rows, events = rows + new_rows, events + new_events
        listings = spark.createDataFrame(rows, S.LISTINGS_SCHEMA)
        got = upsert_into(spark, f"{scratch}/state", listings, spark.createDataFrame(new_events, S.EVENTS_SCHEMA))
        want = C.upsert_state(listings, spark.createDataFrame(events, S.EVENTS_SCHEMA))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    written = [spark.read.parquet(p).count() for p in sorted(glob.glob(f"{scratch}/state/changes/batch=*"))]
    assert written == [2, 2, 2, 0]
