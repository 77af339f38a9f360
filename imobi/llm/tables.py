"""Stored inputs and intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imobi.session import ensure_spark_checkpoint_dir, new_run_dir
from imobi.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new folder of the shared checkpoint folder and reads
    it back: later steps see fixed rows, and a lost executor costs no
    recomputation."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Checkpoints a small table in the shared folder."""
    ensure_spark_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
