"""Streaming jobs: incremental, restartable, and equal to the batch answer.

The stored feed is cut into several arrival files, delivered one at a time;
after each arrival the stream is started again from its checkpoint and runs
until it has caught up.  The final output must equal the batch job over the
whole table, with nothing counted twice.
"""

import os

import pyarrow.parquet as pq
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.operators import changes as C
from imobi.plans import reports as R
from imobi.sources import export_files as X
from imobi.sources.sinks import AppendTable, KeyedTable, SnapshotTable
from imobi.sources.tables import read_listing_events, read_listing_files
from imobi.streaming import jobs as SJ
from imobi.streaming.sources import stream_parquet

PARTS = 4


def _event_parts(src):
    """The stored feed cut into PARTS pieces in file (ingestion) order."""
    table = pq.read_table(src)
    n = table.num_rows
    cuts = [round(i * n / PARTS) for i in range(PARTS + 1)]
    return [(f"part-{i:03d}.parquet", table.slice(cuts[i], cuts[i + 1] - cuts[i]))
            for i in range(PARTS)]


def _arrive(parts, arrivals):
    """Writes arriving files straight into the watched folder."""
    os.makedirs(arrivals, exist_ok=True)
    for name, table in parts:
        pq.write_table(table, os.path.join(arrivals, name))


def _run_in_arrival_order(spark, scratch, events_path, start):
    """Delivers the feed file by file, running the stream (a restart from its
    checkpoint each time) after every arrival, as files reach a real folder."""
    arrivals = os.path.join(scratch, "arrivals")
    for part in _event_parts(events_path):
        _arrive([part], arrivals)
        stream = stream_parquet(spark, arrivals, S.EVENTS_SCHEMA, max_files_per_trigger=1)
        start(stream).awaitTermination()


@pytest.fixture(scope="module")
def events_path():
    return os.path.join(data_root(), "sf0.01", "listing_events.parquet")


@pytest.mark.parametrize("compact_every", [1, 3, 20])
def test_current_listings_stream(spark, scratch, events_path, compact_every):
    _run_in_arrival_order(spark, scratch, events_path,
               lambda s: SJ.start_current_listings(s, f"{scratch}/state", f"{scratch}/ckpt",
                                                   compact_every=compact_every))
    got = KeyedTable(spark, f"{scratch}/state", "listing_id").read()
    events = read_listing_events(spark, os.path.dirname(events_path))
    want = C.current_state(events)
    assert sorted(map(tuple, got.select(*C.STATE_COLUMNS).collect())) == \
        sorted(map(tuple, want.collect()))


def test_daily_event_counts_stream(spark, scratch, events_path):
    _run_in_arrival_order(spark, scratch, events_path,
               lambda s: SJ.start_daily_event_counts(s, f"{scratch}/counts", f"{scratch}/ckpt"))
    got = SnapshotTable(spark, f"{scratch}/counts").read()
    from imobi.functions.expressions import utc_date

    events = read_listing_events(spark, os.path.dirname(events_path))
    want = (C.distinct_events(events).groupBy(utc_date("event_time").alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("events")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_price_band_counts_stream(spark, scratch, events_path):
    _run_in_arrival_order(spark, scratch, events_path,
               lambda s: SJ.start_price_band_counts(s, f"{scratch}/counts", f"{scratch}/ckpt"))
    got = SnapshotTable(spark, f"{scratch}/counts").read()
    events = read_listing_events(spark, os.path.dirname(events_path))
    listed = C.distinct_events(events).where(F.col("kind") == "listed")
    want = R.price_band_counts(listed).select("city", "price_band", "listing_count")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_alerts_stream_exactly_once(spark, scratch, events_path):
    _run_in_arrival_order(spark, scratch, events_path,
               lambda s: SJ.start_large_expensive_alerts(s, f"{scratch}/alerts", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/alerts")
    events = read_listing_events(spark, os.path.dirname(events_path))
    want = C.distinct_events(events).where(
        (F.col("kind") == "listed") & (F.col("area_m2") > 100) & (F.col("price") > 1000000)
    ).select(*SJ.ALERT_COLUMNS)
    rows = got.collect()
    assert len({r.event_id for r in rows}) == len(rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, want.collect()))


def test_windowed_counts_never_exceed_exact(spark, scratch, events_path):
    _run_in_arrival_order(spark, scratch, events_path,
               lambda s: SJ.start_windowed_band_counts(s, f"{scratch}/w", f"{scratch}/ckpt"))
    got = {(r.window_start, r.price_band): r.listings
           for r in spark.read.parquet(f"{scratch}/w").collect()}
    from imobi.functions.expressions import price_band

    events = read_listing_events(spark, os.path.dirname(events_path))
    exact = {(r.s, r.b): r.n for r in C.distinct_events(events).where(F.col("kind") == "listed")
             .select(F.window("event_time", "1 hour").start.alias("s"), price_band("price").alias("b"))
             .where(F.col("b").isNotNull()).groupBy("s", "b").agg(F.count(F.lit(1)).alias("n"))
             .collect()}
    assert got
    assert all(k in exact and v <= exact[k] for k, v in got.items())
    assert sum(1 for k, v in got.items() if v == exact[k]) >= 0.9 * len(got)


def test_export_files_stream(spark, scratch):
    src = os.path.join(data_root(), "sf0.01", "listing_files.parquet")
    table = pq.read_table(src)
    arrivals = os.path.join(scratch, "arrivals")
    names = sorted(set(table.column("file_name").to_pylist()))
    import pyarrow.compute as pc

    staged = [(f"file-{i:03d}.parquet", table.filter(pc.equal(table.column("file_name"), name)))
              for i, name in enumerate(names)]
    half = len(staged) // 2

    def start():
        lines = stream_parquet(spark, arrivals, S.EXPORT_LINES_SCHEMA, max_files_per_trigger=2)
        return SJ.start_export_files_load(lines, f"{scratch}/rows", f"{scratch}/rejects",
                                          f"{scratch}/ckpt")

    _arrive(staged[:half], arrivals)
    start().awaitTermination()
    _arrive(staged[half:], arrivals)
    start().awaitTermination()
    lines = read_listing_files(spark, os.path.dirname(src))
    got = AppendTable(spark, f"{scratch}/rows").read(SJ.EXPORT_ROWS_SCHEMA)
    def key(r):
        return tuple(str(v) for v in r)

    assert sorted(map(tuple, got.collect()), key=key) == \
        sorted(map(tuple, X.load_export_rows(lines).collect()), key=key)
    rejects = AppendTable(spark, f"{scratch}/rejects").read(SJ.REJECTS_SCHEMA)
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, X.export_rejects(lines).collect()))


def test_batches_take_files_up_to_a_size(spark, scratch):
    """Made-up files of one row each."""
    spark.range(6).repartition(6).write.parquet(f"{scratch}/in")
    spark.range(6, 12).repartition(6).write.mode("append").parquet(f"{scratch}/in")
    sizes = [f.stat().st_size for f in os.scandir(f"{scratch}/in") if f.name.endswith(".parquet")]
    batches = []
    stream = stream_parquet(spark, f"{scratch}/in", spark.range(0).schema, max_bytes_per_trigger=3 * max(sizes))
    (stream.writeStream.foreachBatch(lambda batch, _: batches.append([r.id for r in batch.collect()]))
     .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination())
    assert sorted(x for b in batches for x in b) == list(range(12)) and len(batches) >= 3


def test_windows_close_after_lateness_bound(spark, scratch):
    """Made-up listed events: one arrives far later than the 6-hour bound and
    is not counted; one arrives within the bound and is."""
    import datetime as dt

    import pyarrow as pa

    t0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64(),
                                  "int": pa.int32(), "timestamp": pa.timestamp("us", tz="UTC")}
                         [f.dataType.simpleString()]) for f in S.EVENTS_SCHEMA.fields])

    def batch(events):
        cols = {f.name: [] for f in S.EVENTS_SCHEMA.fields}
        for eid, hour in events:
            t = t0 + dt.timedelta(hours=hour)
            values = dict(event_id=eid, listing_id=eid, kind="listed", event_time=t,
                          ingested_at=t0 + dt.timedelta(hours=30), price=600000.0)
            for name in cols:
                cols[name].append(values.get(name))
        return pa.table(cols, schema=schema)

    arrivals = os.path.join(scratch, "arrivals")
    # Each file arrives after the previous one was processed; the watermark
    # is kept in the checkpoint between runs.
    for name, events in (("a.parquet", [(1, 0.5), (2, 1.5), (3, 10.5)]),
                         ("b.parquet", [(4, 1.2), (5, 5.5), (5, 5.5)]),
                         ("c.parquet", [(6, 20.5)])):
        _arrive([(name, batch(events))], arrivals)
        stream = stream_parquet(spark, arrivals, S.EVENTS_SCHEMA, max_files_per_trigger=1)
        SJ.start_windowed_band_counts(stream, f"{scratch}/w", f"{scratch}/ckpt").awaitTermination()
    got = {(r.window_start.hour, r.price_band): r.listings
           for r in spark.read.parquet(f"{scratch}/w").collect()}
    # Watermark after file a: 10.5 - 6 = 4.5 h, so event 4 (hour 1.2) is too
    # late; event 5 (hour 5.5, delivered twice) counts once.  File c moves the
    # watermark to 14.5 h and closes every window before it.
    assert got == {(0, "within"): 1, (1, "within"): 1, (5, "within"): 1, (10, "within"): 1}


def test_events_that_arrive_days_late_are_counted_once(spark, scratch):
    """Newest file first, one restart per file: nothing is lost or repeated."""
    import datetime as dt

    from imobi import schema as S
    from imobi.streaming.jobs import daily_event_counts

    day = dt.datetime(2024, 3, 1, 12)
    folder = os.path.join(scratch, "late")
    # Made-up events; event 2 is delivered twice.
    for number, events in enumerate([[(3, 9), (2, 9)], [(1, 0), (2, 9)], [(4, 4)]]):
        rows = [(i, i, S.DELISTED, day, day + dt.timedelta(days=late)) for i, late in events]
        (spark.createDataFrame(rows, "event_id long, listing_id long, kind string, event_time timestamp, ingested_at timestamp")
         .coalesce(1).write.mode("append").parquet(folder))
        stream = spark.readStream.schema(S.EVENTS_SCHEMA).parquet(folder)
        seen = []
        query = (daily_event_counts(stream).writeStream.outputMode("complete")
                 .foreachBatch(lambda batch, _: seen.extend(batch.collect()))
                 .option("checkpointLocation", os.path.join(scratch, "progress")).trigger(availableNow=True).start())
        query.awaitTermination()
    assert [r.events for r in seen[-1:]] == [4]
