"""Ordered scans over a key's events that do not gather a key in one task.

A window partitioned by listing puts all events of one listing in one task.
Here the events are instead range-partitioned on the full order
``(listing_id, event_time, event_id)``: a listing with very many events spans
several partitions, each a contiguous slice of the global order.  The scan
runs in two passes over those fixed partitions:

1. every partition reports where it ends: its first and last listing and the
   scan state of its last listing (one small row per partition);
2. the states are chained in partition order on the driver -- a list as long
   as the number of partitions, not the data -- and each partition rescans
   its rows starting from the state carried in from its predecessors.

The range-partitioned, sorted events are checkpointed to the shared
checkpoint folder between the passes, so both passes see identical
partitions and a lost executor does not change them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.session import ensure_spark_checkpoint_dir

_MICROS_PER_DAY = 86_400_000_000

SUMMARY_SCHEMA = ("part int, first_listing bigint, last_listing bigint, "
                  "last_has_closed boolean, open_us bigint, open_id bigint, open_city string")
INTERVAL_SCHEMA = ("listing_id bigint, start_us bigint, end_us bigint, "
                   "start_city string, end_city string")


# Event kinds as small integers, computed on the JVM side before the scan.
_OTHER, _LISTED, _DELISTED = 0, 1, 2


def _city(value) -> str | None:
    return value if isinstance(value, str) else None


class _IntervalScanner:
    """Scan state over one partition's sorted events.

    An interval of a listing opens at the first event of kind ``opens`` since
    the last event of kind ``closes`` and ends at the next ``closes`` event:
    with the defaults, a spell on the market from a listing to a delisting.
    The state of a listing is its open interval start.  ``feed`` consumes
    one Arrow batch with array operations and returns the intervals it
    completes; between batches only the state of the current listing is kept.

    Within a batch the rows fall into runs: a run starts at a listing's first
    row or right after a closing row, and ends with the next closing row or
    the listing's last row.  The interval closed by a closing row starts at
    the first opening row of its run -- or, for the batch's first run, at the
    interval still open from the previous batch or partition, which is
    earlier.
    """

    def __init__(self, carry: dict | None, opens: int = _LISTED, closes: int = _DELISTED):
        self.carry = carry
        self.opens = opens
        self.closes = closes
        self.first_listing = None
        self.listing = None
        self.has_closed = False
        self.open = None

    def _entry_state(self, lid: int) -> tuple[dict | None, bool]:
        """Open interval and closing flag of ``lid`` as the batch starts."""
        if lid == self.listing:
            return self.open, self.has_closed
        if self.first_listing is None:
            self.first_listing = lid
            carry = self.carry
            if carry is not None and carry["listing"] == lid:
                return carry, False
        return None, False

    def feed(self, pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["listing_id"].to_numpy()
        kinds = pdf["k"].to_numpy()
        times = pdf["t_us"].to_numpy()
        eids = pdf["event_id"].to_numpy()
        cities = pdf["city"].to_numpy(dtype=object)
        n = len(ids)
        open0, closed0 = self._entry_state(int(ids[0]))

        is_close = kinds == self.closes
        new_listing = np.ones(n, dtype=bool)
        new_listing[1:] = ids[1:] != ids[:-1]
        run_start = new_listing.copy()
        run_start[1:] |= is_close[:-1]
        run = np.cumsum(run_start) - 1

        # First 'listed' row of every run (-1 where a run has none); runs are
        # ascending, so a run's first listed row is where the run number changes.
        first_listed = np.full(int(run[-1]) + 1, -1, dtype=np.int64)
        listed = np.flatnonzero(kinds == self.opens)
        if len(listed):
            runs_of = run[listed]
            head = np.ones(len(listed), dtype=bool)
            head[1:] = runs_of[1:] != runs_of[:-1]
            first_listed[runs_of[head]] = listed[head]

        closing = np.flatnonzero(is_close)
        start = first_listed[run[closing]]
        carried = (run[closing] == 0) & (open0 is not None)
        keep = carried | (start >= 0)
        closing, start, carried = closing[keep], start[keep], carried[keep]
        at = np.maximum(start, 0)
        listed_us = times[at].copy()
        city = cities[at].copy()
        if carried.any():
            listed_us[carried] = open0["us"]
            city[carried] = open0["city"]
        spells = pd.DataFrame({"listing_id": ids[closing], "start_us": listed_us,
                               "end_us": times[closing], "start_city": city,
                               "end_city": cities[closing]})

        last = n - 1
        last_run = int(run[last])
        self.listing = int(ids[last])
        if is_close[last]:
            self.open = None
        elif last_run == 0 and open0 is not None:
            self.open = open0
        elif first_listed[last_run] >= 0:
            j = int(first_listed[last_run])
            self.open = {"listing": self.listing, "us": int(times[j]), "id": int(eids[j]),
                         "city": _city(cities[j])}
        else:
            self.open = None
        last_listing_start = int(np.flatnonzero(new_listing)[-1])
        self.has_closed = bool(is_close[last_listing_start:].any()) or (
            last_listing_start == 0 and closed0)
        return spells


def _kind_code():
    k = F.col("kind")
    return (F.when(k == S.LISTED, F.lit(_LISTED)).when(k == S.DELISTED, F.lit(_DELISTED))
            .otherwise(F.lit(_OTHER)).cast("byte"))


def _ordered(events: DataFrame) -> DataFrame:
    spark = events.sparkSession
    ensure_spark_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["listing_id", "event_time", "event_id"]
    ordered = (events.select("listing_id", "event_time", "event_id", "kind", "city")
               .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
               .select("listing_id", F.unix_micros("event_time").alias("t_us"),
                       "event_id", _kind_code().alias("k"), "city"))
    return ordered.checkpoint(eager=True)


def _interval_scan(events: DataFrame, opens: int, closes: int) -> DataFrame:
    """Completed intervals of de-duplicated ``events`` (see
    :class:`_IntervalScanner`) as start and end in microseconds, with the
    city of the opening and of the closing event."""
    ordered = _ordered(events)

    def summarize(it):
        scanner, part = None, None
        for pdf in it:
            if not len(pdf):
                continue
            if scanner is None:
                part, scanner = int(pdf["_part"].iloc[0]), _IntervalScanner(None, opens, closes)
            scanner.feed(pdf)
        if scanner is None:
            return
        o = scanner.open
        yield pd.DataFrame([{
            "part": part, "first_listing": scanner.first_listing,
            "last_listing": scanner.listing, "last_has_closed": scanner.has_closed,
            "open_us": None if o is None else o["us"],
            "open_id": None if o is None else o["id"],
            "open_city": None if o is None else o["city"],
        }])

    with_part = ordered.withColumn("_part", F.spark_partition_id())
    summaries = sorted(with_part.mapInPandas(summarize, SUMMARY_SCHEMA).collect(),
                       key=lambda r: r.part)

    carries: dict[int, dict] = {}
    carry, prev_last = None, None
    for s in summaries:
        cin = carry if prev_last is not None and s.first_listing == prev_last else None
        if cin is not None:
            carries[s.part] = cin
        if s.first_listing == s.last_listing and not s.last_has_closed and cin is not None:
            carry = cin
        elif s.open_us is not None:
            carry = {"listing": s.last_listing, "us": s.open_us, "id": s.open_id,
                     "city": s.open_city}
        else:
            carry = None
        prev_last = s.last_listing

    def emit(it):
        scanner = None
        for pdf in it:
            if not len(pdf):
                continue
            if scanner is None:
                scanner = _IntervalScanner(carries.get(int(pdf["_part"].iloc[0])), opens, closes)
            intervals = scanner.feed(pdf)
            if len(intervals):
                yield intervals

    return with_part.mapInPandas(emit, INTERVAL_SCHEMA)


def _days(start: str, end: str):
    return (F.col(end) - F.col(start)) / F.lit(_MICROS_PER_DAY)


def market_spells_scan(events: DataFrame) -> DataFrame:
    """Completed spells on the market of de-duplicated ``events``: one row per
    delisting preceded by a listing with no other delisting in between.
    Columns: listing_id, listed_at, delisted_at, days_on_market, city (of the
    listing event)."""
    spells = _interval_scan(events, _LISTED, _DELISTED)
    return spells.select(
        "listing_id",
        F.timestamp_micros("start_us").alias("listed_at"),
        F.timestamp_micros("end_us").alias("delisted_at"),
        _days("start_us", "end_us").alias("days_on_market"),
        F.col("start_city").alias("city"),
    )


def relisting_gaps_scan(events: DataFrame) -> DataFrame:
    """Times off the market of de-duplicated ``events``: one row per 'listed'
    event preceded by a delisting with no other listing in between, from the
    first such delisting.  Columns: listing_id, delisted_at, relisted_at,
    days_off_market, city (of the relisting event)."""
    gaps = _interval_scan(events, _DELISTED, _LISTED)
    return gaps.select(
        "listing_id",
        F.timestamp_micros("start_us").alias("delisted_at"),
        F.timestamp_micros("end_us").alias("relisted_at"),
        _days("start_us", "end_us").alias("days_off_market"),
        F.col("end_city").alias("city"),
    )
