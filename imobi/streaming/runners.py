"""Streaming jobs run over the tables stored in a data folder.

Each function streams one stored table (a single Parquet file, or a folder
of Parquet files into which new files arrive), runs the job until the
available input is processed, and returns the job's output table.  Outputs
and checkpoints go to a fresh run folder below the session's checkpoint
folder, so a job can be stopped and resumed from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.operators import event_follow_ups as follow_ups
from imobi.session import new_run_dir
from imobi.sources.sinks import AppendTable, KeyedTable, SnapshotTable, is_folder
from imobi.sources.tables import LISTING_EVENTS, LISTING_FILES, table_path
from imobi.streaming import jobs as SJ
from imobi.streaming.corrections import CorrectedTable, start_corrected
from imobi.streaming.sources import stream_parquet


# A long backlog of export files is loaded in batches of this size.
EXPORT_BATCH_BYTES = 256 << 30


def _table_stream(spark: SparkSession, data_dir: str, table: str, schema, max_bytes: int | None = None) -> DataFrame:
    """Streams a stored table: a folder of Parquet files, or a single file
    next to the other tables."""
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return stream_parquet(spark, path, schema, max_bytes_per_trigger=max_bytes)
    return stream_parquet(spark, data_dir, schema, f"{table}.parquet", max_bytes_per_trigger=max_bytes)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, LISTING_EVENTS, S.EVENTS_SCHEMA)


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_current_listings")
    SJ.start_current_listings(_events(spark, data_dir), f"{run}/state",
                              f"{run}/checkpoint").awaitTermination()
    return (KeyedTable(spark, f"{run}/state", "listing_id").read(SJ.STATE_SCHEMA)
            .select("listing_id", "status", "price", "updated_at"))


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_daily_event_counts")
    SJ.start_daily_event_counts(_events(spark, data_dir), f"{run}/counts",
                                f"{run}/checkpoint").awaitTermination()
    return SnapshotTable(spark, f"{run}/counts").read("day date, kind string, events bigint")


def stream_price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_price_band_counts")
    SJ.start_price_band_counts(_events(spark, data_dir), f"{run}/counts",
                               f"{run}/checkpoint").awaitTermination()
    return SnapshotTable(spark, f"{run}/counts").read(
        "city string, price_band string, listing_count bigint")


def stream_large_expensive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_large_expensive_alerts")
    SJ.start_large_expensive_alerts(_events(spark, data_dir), f"{run}/alerts",
                                    f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/alerts")


def stream_windowed_band_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_windowed_band_counts")
    SJ.start_windowed_band_counts(_events(spark, data_dir), f"{run}/counts",
                                  f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/counts")


def stream_export_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_export_files_load")
    lines = _table_stream(spark, data_dir, LISTING_FILES, S.EXPORT_LINES_SCHEMA, EXPORT_BATCH_BYTES)
    SJ.start_export_files_load(lines, f"{run}/rows", f"{run}/rejects",
                               f"{run}/checkpoint").awaitTermination()
    return AppendTable(spark, f"{run}/rows").read(SJ.EXPORT_ROWS_SCHEMA)


def _corrected(spark: SparkSession, data_dir: str, name: str, follow_up: Callable[[DataFrame], DataFrame]) -> CorrectedTable:
    run = new_run_dir(spark, name)
    table = CorrectedTable(spark, f"{run}/table", follow_up, S.EVENTS_SCHEMA)
    start_corrected(_events(spark, data_dir), table, f"{run}/checkpoint").awaitTermination()
    return table


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each price cut, corrected by late events."""
    return _corrected(spark, data_dir, "stream_price_drop_alerts", follow_ups.price_drops).read()


def stream_listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listed property left the market within 90 days."""
    table = _corrected(spark, data_dir, "stream_listing_outcomes", follow_ups.delistings_in_time)
    latest = F.broadcast(table.events().agg(F.max("event_time").alias("latest")))  # one row
    return follow_ups.with_outcomes(table.read().join(latest), F.col("latest")).drop("latest")


def stream_feed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of events of one listing within days of each other."""
    return _corrected(spark, data_dir, "stream_feed_bursts", follow_ups.bursts).read()
