"""Streaming readers of files that arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_parquet(spark: SparkSession, folder: str, schema: T.StructType,
                   file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a fixed schema.

    Spark's file source records which files each micro-batch took in its
    checkpoint, so after a restart finished files are not read again.  A
    micro-batch takes all files that wait, or as many as one of the two bounds
    allows (at least one).
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)
