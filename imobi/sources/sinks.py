"""Where results go: named tables in a run folder, and tables kept current
by a stream or by repeated merges.

Nothing here deletes or replaces data.  A job run writes into a folder of its
own; a table that changes over time is a sequence of committed snapshots, each
written into a new folder, of which readers take the newest.  Spark's commit
protocol marks a finished write with a ``_SUCCESS`` file, so a write that
died half-way is simply never read.
"""

from __future__ import annotations

import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class TableWriter:
    """Writes named Parquet tables below one folder of a job run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: dict[str, str] = {}
        self._lock = threading.Lock()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Writes ``df`` as table ``name`` and returns the written table.

        With ``key``, rows are sorted by it within each output partition (no
        shuffle), so Parquet min/max statistics let lookups by key skip most
        row groups.  Reading the result back cuts the lineage: later steps
        start from the stored rows instead of recomputing them.
        """
        path = self.path(name)
        if key is not None:
            df = df.sortWithinPartitions(key)
        df.write.mode("errorifexists").parquet(path)
        with self._lock:
            self.written[name] = path
        return self.spark.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(batch, path)`` of the committed snapshots below ``root``."""
    fs, hroot = _hadoop_fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        m = re.fullmatch(r"batch=(\d+)-[0-9a-f]+", name)
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append((int(m.group(1)), status.getPath().toString()))
    return sorted(found)


class _Batches:
    """Numbered batches, each committed once into a folder of its own.

    A batch that is already committed is skipped, so a micro-batch that runs
    again is harmless.  The writer of a table lists its folder once and then
    remembers what it commits; readers list it anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[int, str] | None = None

    def committed(self) -> list[tuple[int, str]]:
        return list_committed(self.spark, self.root)

    def known(self) -> dict[int, str]:
        if self._known is None:
            self._known = dict(self.committed())
        return self._known

    def _write(self, batch: int, df: DataFrame) -> None:
        if batch in self.known():
            return
        path = f"{self.root}/batch={batch:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self.known()[batch] = path


class SnapshotTable(_Batches):
    """A table replaced as a whole by each batch; ``read()`` returns the newest."""

    def commit(self, batch: int, df: DataFrame, key: str | None = None) -> None:
        self._write(batch, df if key is None else df.sortWithinPartitions(key))

    def read(self, schema: str | None = None) -> DataFrame | None:
        done = self.committed()
        if not done:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(done[-1][1])


class AppendTable(_Batches):
    """A table grown by committed batches; it reads as the union of them."""

    def append(self, batch: int, df: DataFrame) -> None:
        self._write(batch, df)

    def read(self, schema: str) -> DataFrame:
        paths = [p for _, p in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A table of one row per key, kept current by batches of changed rows.

    ``upsert(batch, rows)`` appends only the rows of the keys the batch
    changed, in a folder of their own, so the cost of a batch follows the
    size of the change, not of the table.  Every ``compact_every`` change
    batches the table is compacted: the newest row of every key is written
    once as a full base snapshot, so a reader never combines more than that
    many change folders with the base.  ``read()`` returns the newest row of
    every key: the change rows of the latest batch win over older change rows
    and over the base.

    Each batch must hold at most one row per key (as a streaming aggregation
    in update mode emits); a key then has at most ``compact_every`` change
    rows to choose from, however hot it is.
    """

    BATCH = "_batch"

    def __init__(self, spark: SparkSession, root: str, key: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.compact_every = compact_every
        self.base = SnapshotTable(spark, f"{self.root}/base")
        self.changes = AppendTable(spark, f"{self.root}/changes")

    @staticmethod
    def _pending(bases: list[tuple[int, str]], changes: list[tuple[int, str]]):
        """The latest base snapshot and the change batches after it."""
        base = max(bases, default=None)
        after = -1 if base is None else base[0]
        return base, [(b, p) for b, p in sorted(changes) if b > after]

    def next_batch(self) -> int:
        return max(self.changes.known(), default=-1) + 1

    def upsert(self, batch: int, rows: DataFrame) -> None:
        """Records the changed rows of ``batch``; a batch already recorded is
        skipped, so a replayed micro-batch changes nothing."""
        self.changes.append(batch, rows.withColumn(self.BATCH, F.lit(batch).cast("long")))
        base, pending = self._pending(list(self.base.known().items()), list(self.changes.known().items()))
        if len(pending) >= self.compact_every:
            self.base.commit(pending[-1][0], self._combine(base, pending), key=self.key)

    def _combine(self, base: tuple[int, str] | None,
                 pending: list[tuple[int, str]]) -> DataFrame | None:
        if not pending:
            return None if base is None else self.spark.read.parquet(base[1])
        changed = self.spark.read.parquet(*[p for _, p in pending])
        if len(pending) == 1:
            # One batch holds at most one row per key: nothing to choose.
            latest = changed.drop(self.BATCH)
        else:
            newest = Window.partitionBy(self.key).orderBy(F.col(self.BATCH).desc())
            latest = (changed.withColumn("_newest", F.row_number().over(newest))
                      .where(F.col("_newest") == 1).drop("_newest", self.BATCH))
        if base is None:
            return latest
        kept = self.spark.read.parquet(base[1]).join(
            latest.select(self.key), self.key, "left_anti")
        return kept.unionByName(latest)

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The newest row of every key; with ``schema``, an empty table of
        that schema when nothing is recorded yet."""
        df = self._combine(*self._pending(self.base.committed(), self.changes.committed()))
        if df is None and schema is not None:
            return self.spark.createDataFrame([], schema)
        return df
