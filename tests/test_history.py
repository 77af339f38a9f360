"""Listing history on a made-up feed in which one listing has most events."""

import datetime as dt
import random

import pytest
from conftest import shuffled_rows

from imobi import schema as S
from imobi.operators import history as H

T = dt.datetime(2024, 1, 30, 22)


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up events over some weeks, with ties in time and repeated events."""
    rnd = random.Random(3)
    rows = []
    for event_id in range(1200):
        listing = 1 if event_id % 3 else rnd.randint(2, 30)
        at = T + dt.timedelta(hours=rnd.randint(0, 900))
        kind = rnd.choice(["listed", "price_changed", "price_changed", "delisted"])
        price = None if kind == "delisted" or rnd.random() < 0.2 else float(rnd.randint(1, 4))
        rows.append((event_id, listing, kind, at, at, price, rnd.choice(["A", "B", None]), *[None] * 6))
    return spark.createDataFrame(rows + rows[:50], S.EVENTS_SCHEMA)


def _replayed(feed):
    listings = {}
    for e in sorted(set(feed.collect()), key=lambda e: (e.event_time, e.event_id)):
        listings.setdefault(e.listing_id, []).append(e)
    return listings


@pytest.mark.parametrize("busy_events", [50, 10_000])
def test_periods_match_a_replay(feed, monkeypatch, busy_events):
    monkeypatch.setattr(H, "BUSY_EVENTS", busy_events)
    want = []
    for listing, events in _replayed(feed).items():
        price, states = None, {}
        for e in events:
            price = e.price if e.kind != "delisted" and e.price is not None else price
            states[e.event_time] = ("delisted" if e.kind == "delisted" else "active", price)
        starts = [(at, state) for i, (at, state) in enumerate(states.items())
                  if i == 0 or state != list(states.values())[i - 1]]
        ends = [at for at, _ in starts[1:]] + [None]
        want += [(listing, at, end, *state) for (at, state), end in zip(starts, ends)]
    got = [tuple(r) for r in H.listing_periods(feed).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_events_are_shuffled_once(feed, monkeypatch):
    monkeypatch.setattr(H, "BUSY_EVENTS", 10_000)
    assert shuffled_rows(H.listing_periods(feed)) <= feed.count()


@pytest.mark.parametrize("busy_events", [50, 10_000])
def test_periods_of_events_without_a_time_or_listing(spark, monkeypatch, busy_events):
    """Made-up events: one without a time gives its price to later ones but starts no period; one without a listing gives nothing."""
    monkeypatch.setattr(H, "BUSY_EVENTS", busy_events)
    rows = [(i, 1, "delisted", T + dt.timedelta(hours=i), None) for i in range(3000)]
    rows += [(5000, 1, "listed", None, 7.0), (5001, 2, "listed", None, 8.0), (5002, 2, "delisted", T, None), (5003, None, "listed", T, 9.0)]
    events = spark.createDataFrame(rows, "event_id long, listing_id long, kind string, event_time timestamp, price double")
    assert sorted(map(tuple, H.listing_periods(events).collect())) == [(1, T, None, "delisted", 7.0), (2, T, None, "delisted", 8.0)]


def test_price_drops_match_a_replay(feed):
    want = {}
    for events in _replayed(feed).values():
        opening, prices = None, []
        for e in events:
            if e.kind == "delisted":
                if opening is not None:
                    want.setdefault(opening.city, []).append(prices[0] - prices[-1] if prices else 0)
                opening, prices = None, []
                continue
            if e.kind == "listed" and opening is None:
                opening = e
            if opening is not None and e.price is not None:
                prices.append(e.price)
    got = {r.city: r for r in H.price_drops_before_delisting(feed).collect()}
    assert set(got) == set(want)
    for city, changes in want.items():
        drops = [d for d in changes if d > 0]
        assert got[city].completed_spells == len(changes)
        assert got[city].drop_share == pytest.approx(len(drops) / len(changes))
        assert got[city].mean_drop == pytest.approx(sum(drops) / len(drops))


def test_no_events(spark):
    none = spark.createDataFrame([], S.EVENTS_SCHEMA)
    for job in (H.listing_periods, H.price_drops_before_delisting, H.month_end_stock):
        assert job(none).count() == 0
