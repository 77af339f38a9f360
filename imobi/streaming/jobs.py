"""Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and the folders for its
output and its checkpoint, and starts the query.  Progress (files read, state
of aggregations) lives in the checkpoint folder, so a stopped query resumes
where it left off.  Outputs are written so that a replayed micro-batch does
not change them: the file sink's own commit log, or tables that skip a batch
already committed (see :mod:`imobi.sources.sinks`).

Events can arrive in any order, days late, and more than once.  Every event_id
seen is therefore remembered: a watermark would bound that state but drop late
events.  Keep the state on disk with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from imobi import schema as S
from imobi.functions.expressions import price_band, utc_date
from imobi.operators.changes import event_structs, state_aggregates, state_columns
from imobi.sources import export_files as X
from imobi.sources.sinks import AppendTable, KeyedTable, SnapshotTable

STATE_SCHEMA = ("listing_id bigint, status string, price double, city string, "
                "district string, area_m2 double, bedrooms int, bathrooms int, "
                "year_built int, distance_km double, updated_at timestamp")
EXPORT_ROWS_SCHEMA = ("file_name string, line_no int, listing_id bigint, city string, "
                      "district string, area_m2 double, bedrooms int, bathrooms int, "
                      "year_built int, distance_km double, price double")
REJECTS_SCHEMA = "file_name string, line_no int, reason string, detail string"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def distinct_events(events: DataFrame) -> DataFrame:
    """Drops redelivered copies of an event (same event_id)."""
    return events.dropDuplicates(["event_id"])


def start_current_listings(events: DataFrame, table_dir: str, checkpoint_dir: str,
                           available_now: bool = True,
                           interval: str | None = None,
                           compact_every: int = 20) -> StreamingQuery:
    """Keeps a current-state table of listings up to date from the feed.

    A streaming aggregation holds, per listing, the maxima that define its
    state (see :mod:`imobi.operators.changes`); a late event older than the
    stored state cannot win a maximum, so it never overwrites newer values.
    Each micro-batch emits only the listings it changed, one row each, and
    appends them to a :class:`~imobi.sources.sinks.KeyedTable`: a batch
    writes its change, not the whole table, and the table is compacted every
    ``compact_every`` batches.
    """
    table = KeyedTable(events.sparkSession, table_dir, "listing_id", compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch.select(*state_columns()))

    agg = event_structs(events).groupBy("listing_id").agg(*state_aggregates())
    writer = (agg.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def _start_snapshot(result: DataFrame, table_dir: str, checkpoint_dir: str,
                    available_now: bool, interval: str | None) -> StreamingQuery:
    """Writes the complete result of a small streaming aggregation as a new
    snapshot after every micro-batch."""
    table = SnapshotTable(result.sparkSession, table_dir)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch)

    writer = (result.writeStream.outputMode("complete").foreachBatch(snapshot)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Distinct events per UTC day of occurrence and kind; late events count
    toward the day they happened."""
    return (distinct_events(events)
            .groupBy(utc_date("event_time").alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("events")))


def start_daily_event_counts(events: DataFrame, table_dir: str, checkpoint_dir: str,
                             available_now: bool = True,
                             interval: str | None = None) -> StreamingQuery:
    return _start_snapshot(daily_event_counts(events), table_dir, checkpoint_dir,
                           available_now, interval)


def listed_band_counts(events: DataFrame) -> DataFrame:
    """Newly listed properties per city and price band; the null city
    counts 0."""
    listed = distinct_events(events.where(F.col("kind") == S.LISTED))
    return (listed.select("city", price_band("price").alias("price_band"))
            .where(F.col("price_band").isNotNull())
            .groupBy("city", "price_band").agg(F.count("city").alias("listing_count")))


def start_price_band_counts(events: DataFrame, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    return _start_snapshot(listed_band_counts(events), table_dir, checkpoint_dir,
                           available_now, interval)


ALERT_COLUMNS = ["event_id", "listing_id", "event_time", "city", "district", "area_m2", "price"]


def large_expensive_alerts(events: DataFrame, area_over: float = S.LARGE_AREA_OVER,
                           price_over: float = S.EXPENSIVE_PRICE_OVER) -> DataFrame:
    """One alert per newly listed property over the area and price bounds."""
    hits = events.where((F.col("kind") == S.LISTED) & (F.col("area_m2") > area_over)
                        & (F.col("price") > price_over))
    return distinct_events(hits).select(*ALERT_COLUMNS)


def start_large_expensive_alerts(events: DataFrame, sink_dir: str, checkpoint_dir: str,
                                 available_now: bool = True,
                                 interval: str | None = None) -> StreamingQuery:
    """Appends alerts to a Parquet sink.  The file sink's commit log makes
    the output exactly-once: a replayed batch is not written twice."""
    writer = (large_expensive_alerts(events).writeStream.outputMode("append")
              .format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def windowed_band_counts(events: DataFrame, lateness: str = "6 hours",
                         window: str = "1 hour") -> DataFrame:
    """New listings per hour of event time and price band.

    The watermark trails the latest event time by ``lateness``: a window is
    final and emitted once the watermark passes its end, and events arriving
    later than that are not counted.
    """
    listed = (events.where(F.col("kind") == S.LISTED)
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["event_id"]))
    return (listed.select(F.window("event_time", window).alias("w"),
                          price_band("price").alias("price_band"))
            .where(F.col("price_band").isNotNull())
            .groupBy("w", "price_band").agg(F.count(F.lit(1)).alias("listings"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "price_band", "listings"))


def start_windowed_band_counts(events: DataFrame, sink_dir: str, checkpoint_dir: str,
                               lateness: str = "6 hours", available_now: bool = True,
                               interval: str | None = None) -> StreamingQuery:
    writer = (windowed_band_counts(events, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def start_export_files_load(lines: DataFrame, rows_dir: str, rejects_dir: str,
                            checkpoint_dir: str, available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    """Loads export files as they arrive, each file whole in one micro-batch.

    Every batch is parsed with the batch loader; its typed rows are appended
    to the rows table and its rejects to the quarantine table.  Both skip a
    batch they already hold, and the file source never hands out a finished
    file again, so no file contributes rows twice.  Nothing is cached: each
    step reads the batch's files anew, so a lost executor costs no lines.
    """
    spark = lines.sparkSession
    rows_table = AppendTable(spark, rows_dir)
    rejects_table = AppendTable(spark, rejects_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        headers = X.materialized_headers(batch)
        rejects_table.append(batch_id, X.export_rejects(batch, headers))
        rows_table.append(batch_id, X.load_export_rows(batch, headers))

    writer = (lines.writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()
