"""Results per listing that late events add to, change or withdraw.

What an event means can depend on events before and after it, and these may
arrive in any order.  So the feed's events are kept as they arrive, and a
micro-batch computes anew what belongs to the listings it touched, from all
their events so far.  The results of a listing's newest batch replace its
earlier ones as a whole; a result that no longer holds is withdrawn by not
being there.  The outcome is thus the same for every order of arrival, every
split into batches, and across restarts: a batch that runs again finds its
events and results already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from imobi.operators.joins import join_small_side
from imobi.sources.sinks import AppendTable, SnapshotTable

BATCH = "_batch"


class CorrectedTable:
    """Rows that ``follow_up`` derives from the events of each listing.

    Below ``root`` lie the events and the derived rows of every batch.  Each
    ``compact_every`` batches all valid rows are written once more as a whole,
    so a reader combines only the batches since then.
    """

    def __init__(self, spark: SparkSession, root: str, follow_up: Callable[[DataFrame], DataFrame],
                 event_schema: T.StructType, compact_every: int = 20):
        self.spark, self.follow_up, self.compact_every = spark, follow_up, compact_every
        self.root, self.event_schema = root, event_schema
        self.log = AppendTable(spark, f"{root}/events")
        self.rows = AppendTable(spark, f"{root}/rows")
        self.base = SnapshotTable(spark, f"{root}/base")

    def _batches(self, table: AppendTable, after: int, upto: int) -> DataFrame | None:
        paths = [path for batch, path in sorted(table.known().items()) if after < batch <= upto]
        return self.spark.read.parquet(*paths) if paths else None

    def absorb(self, batch: DataFrame, number: int) -> None:
        """Adds the events of one micro-batch and corrects the results of its listings."""
        self.log.append(number, batch.withColumn(BATCH, F.lit(number).cast("bigint")))
        events = self._batches(self.log, -1, number)
        if min(self.log.known()) < number:  # the first batch touches all listings so far
            touched = self._batches(self.log, number - 1, number).select("listing_id").distinct()
            events = join_small_side(events, touched, "listing_id", how="left_semi")
        self.rows.append(number, self.follow_up(events.drop(BATCH)).withColumn(BATCH, F.lit(number).cast("bigint")))
        if len([done for done in self.rows.known() if done > max(self.base.known(), default=-1)]) >= self.compact_every:
            self.base.commit(number, self._valid(number))

    def _valid(self, upto: int) -> DataFrame | None:
        since, path = max([(batch, path) for batch, path in self.base.known().items() if batch <= upto], default=(-1, None))
        base = self.spark.read.parquet(path) if path else None
        if since == upto:
            return base
        rows = self._batches(self.rows, since, upto)
        columns = [name for name in rows.columns if name != BATCH]
        if min(self.log.known()) == upto:  # nothing could correct the first batch yet
            return rows.select(columns)
        newest = self._batches(self.log, since, upto).groupBy("listing_id").agg(F.max(BATCH).alias(BATCH))
        rows = join_small_side(rows, newest, ["listing_id", BATCH], how="left_semi").select(columns)
        if base is None:
            return rows
        return join_small_side(base, newest.select("listing_id"), "listing_id", how="left_anti").select(columns).unionByName(rows)

    def read(self) -> DataFrame:
        """The results that hold after the last finished batch."""
        now = CorrectedTable(self.spark, self.root, self.follow_up, self.event_schema)  # lists the folders anew
        if not now.rows.known():
            return self.follow_up(self.spark.createDataFrame([], self.event_schema))
        return now._valid(max(now.rows.known()))

    def events(self) -> DataFrame:
        """All events so far, copies included."""
        return self.log.read(self.event_schema)


def start_corrected(events: DataFrame, table: CorrectedTable, checkpoint_dir: str, available_now: bool = True,
                    interval: str = "10 seconds") -> StreamingQuery:
    """Keeps ``table`` up to date with a stream of events."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (events.writeStream.foreachBatch(table.absorb).option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger).start())
