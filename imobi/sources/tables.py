"""Typed readers of the stored listing tables.

Each table is one Parquet dataset below a data folder.  Readers select the
declared columns with their declared types; Catalyst then prunes the columns
a query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imobi import schema as S

LISTINGS = "listings"
LISTING_EVENTS = "listing_events"
LISTING_FILES = "listing_files"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto ``schema``: the declared columns, in order, cast
    to their declared types.  A cast to the stored type is a no-op."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, table: str,
               schema: T.StructType) -> DataFrame:
    return typed(spark.read.parquet(table_path(data_dir, table)), schema)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings table: one row per exported listing version."""
    return read_table(spark, data_dir, LISTINGS, S.LISTINGS_SCHEMA)


def read_listing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing change feed, one row per delivered event."""
    return read_table(spark, data_dir, LISTING_EVENTS, S.EVENTS_SCHEMA)


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of listing export CSV files, one row per physical line."""
    return read_table(spark, data_dir, LISTING_FILES, S.EXPORT_LINES_SCHEMA)
