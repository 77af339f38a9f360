"""Price cuts, outcomes and bursts against a sequential replay of each listing's
events, as batch results and as streams with files in any order."""

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_root, shuffled_rows
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.operators import event_follow_ups as E
from imobi.sources.tables import read_listing_events
from imobi.streaming.corrections import CorrectedTable, start_corrected
from imobi.streaming.sources import stream_parquet


def by_listing(events):
    once = {r.event_id: r for r in events}
    listings = defaultdict(list)
    for r in sorted(once.values(), key=lambda r: (r.event_time, r.event_id)):
        listings[r.listing_id].append(r)
    return listings.values()


def replayed_drops(events):
    rows = []
    for own in by_listing(events):
        priced = [r for r in own if r.kind != "delisted" and r.price is not None]
        rows += [(b.event_id, b.listing_id, b.event_time, a.price, b.price) for a, b in zip(priced, priced[1:])
                 if b.kind == "price_changed" and b.price < a.price]
    return rows


def replayed_delistings(events):
    rows = []
    for own in by_listing(events):
        for n, r in enumerate(own):
            if r.kind == "listed":
                end = next((x.event_time for x in own[n + 1:] if x.kind == "delisted"), None)
                in_time = end is not None and end - r.event_time <= dt.timedelta(days=90)
                rows.append((r.event_id, r.listing_id, r.city, r.event_time, end if in_time else None))
    return rows


def replayed_bursts(events):
    rows = []
    for own in by_listing(events):
        run = [own[0]]
        for r in own[1:] + [None]:
            if r is not None and r.event_time - run[-1].event_time < dt.timedelta(days=7):
                run.append(r)
                continue
            if len(run) > 1:
                rows.append((run[0].listing_id, run[0].event_time, run[-1].event_time, len(run)))
            run = [r]
    return rows


CASES = [(E.price_drops, replayed_drops), (E.delistings_in_time, replayed_delistings), (E.bursts, replayed_bursts)]


def same(got, want):
    return sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("follow_up, replay", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_equals_replay(spark, follow_up, replay, folder):
    events = read_listing_events(spark, os.path.join(data_root(), folder))
    assert same(follow_up(events), replay(events.collect()))


@pytest.mark.parametrize("follow_up, replay", CASES)
def test_edges_of_time_and_a_busy_listing(spark, follow_up, replay):
    """Made-up events: gaps of exactly 7 and 90 days, equal moments, and one listing with most events."""
    start, draw, rows = dt.datetime(2024, 1, 1), random.Random(4), []
    for event_id in range(3000):
        listing = 1 if draw.random() < 0.6 else draw.randrange(2, 90)
        at = start + dt.timedelta(days=draw.choice([0, 7, 14, 90, 97, 180, draw.randrange(700)]), microseconds=draw.choice([0, 0, 1]))
        rows.append((event_id, listing, draw.choice(["listed", "price_changed", "price_changed", "delisted"]), at,
                     draw.choice([None, 1.0, 2.0, 3.0]), draw.choice([None, "A"])))
    events = spark.createDataFrame(rows + rows[:50], "event_id long, listing_id long, kind string, event_time timestamp, price double, city string")
    assert same(follow_up(events), replay(events.collect()))
    assert follow_up(events.limit(0)).count() == 0


def test_bursts_shuffle_events_twice(spark):
    """Made-up events of listings with three each: shuffled once to find copies and once to follow each listing."""
    rows = [(i, i % 200, dt.datetime(2024, 1, 1) + dt.timedelta(days=i // 200 * 5)) for i in range(600)]
    found = E.bursts(spark.createDataFrame(rows, "event_id long, listing_id long, event_time timestamp"))
    assert found.count() == 200
    assert shuffled_rows(found) <= 2 * len(rows)


@pytest.mark.parametrize("follow_up, replay", CASES)
@pytest.mark.parametrize("order", ["forward", "backward", "mixed"])
def test_stream_gives_the_same_for_every_order_of_arrival(spark, scratch, follow_up, replay, order):
    """Restarts after every file; a batch that runs again changes nothing."""
    stored = pq.read_table(os.path.join(data_root(), "odd", "listing_events.parquet"))
    size = -(-len(stored) // 3)
    files = [stored.slice(at, size) for at in range(0, len(stored), size)]
    if order == "backward":
        files.reverse()
    if order == "mixed":
        rows = list(range(len(stored)))
        random.Random(2).shuffle(rows)
        files = [stored.take(rows[at:at + size]) for at in range(0, len(stored), size)]
    os.makedirs(f"{scratch}/arrivals")
    seen = []
    for n, file in enumerate(files):
        pq.write_table(file, f"{scratch}/arrivals/{n}.parquet")
        table = CorrectedTable(spark, f"{scratch}/table", follow_up, S.EVENTS_SCHEMA, compact_every=2)
        stream = stream_parquet(spark, f"{scratch}/arrivals", S.EVENTS_SCHEMA, max_files_per_trigger=1)
        start_corrected(stream, table, f"{scratch}/checkpoint").awaitTermination()
        seen.append(table.read().count())
    table.absorb(spark.read.schema(S.EVENTS_SCHEMA).parquet(f"{scratch}/arrivals/0.parquet"), 0)
    assert same(table.read(), replay(table.events().collect())) and len(seen) == 3
    assert table.events().count() == len(stored)


def test_outcomes_wait_for_ninety_days(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, start, start), (2, start, None), (3, start + dt.timedelta(days=10), None)]
    listed = spark.createDataFrame(rows, "event_id long, listed_at timestamp, delisted_at timestamp")
    latest = F.lit(start + dt.timedelta(days=100))
    got = {r.event_id: r.outcome for r in E.with_outcomes(listed, latest).collect()}
    assert got == {1: "delisted", 2: "still_listed", 3: "open"}
