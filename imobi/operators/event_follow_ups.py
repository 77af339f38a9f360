"""What follows from the order of a listing's events: price cuts, how long an
offer stood, and bursts of changes.

Each function takes any set of whole listings, in any order and with events
delivered twice, so the same code answers over the stored feed and over the
listings that a micro-batch touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.operators.changes import distinct_events, is_price_event
from imobi.operators.history import by_listing, with_nearest

ORDER = ["event_time", "event_id"]
MICROS_PER_DAY = 86_400_000_000
OUTCOME_DAYS = 90
BURST_DAYS = 7


def micros_between(earlier: str, later: str) -> Column:
    """Time between two moments, whatever the session's time zone."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def price_drops(events: DataFrame) -> DataFrame:
    """One row per price change to less than the listing's price just before it."""
    prices = distinct_events(events.where(is_price_event()).select("event_id", "listing_id", "kind", "event_time", "price"))
    return (with_nearest(prices, ORDER, ["price"])
            .where((F.col("kind") == S.PRICE_CHANGED) & (F.col("price") < F.col("before_price")))
            .select("event_id", "listing_id", "event_time", F.col("before_price").alias("previous_price"), "price"))


def delistings_in_time(events: DataFrame, days: int = OUTCOME_DAYS) -> DataFrame:
    """One row per listed event, with the listing's next delisting if it comes within ``days``."""
    marked = distinct_events(events.where(F.col("kind").isin(S.LISTED, S.DELISTED))
                             .select("event_id", "listing_id", "kind", "event_time", "city"))
    marked = marked.withColumn("end", F.when(F.col("kind") == S.DELISTED, F.col("event_time")))
    in_time = micros_between("event_time", "after_end") <= days * MICROS_PER_DAY
    return (with_nearest(marked, ORDER, ["end"], after=True).where(F.col("kind") == S.LISTED)
            .select("event_id", "listing_id", "city", F.col("event_time").alias("listed_at"),
                    F.when(in_time, F.col("after_end")).alias("delisted_at")))


def with_outcomes(listed: DataFrame, latest: Column, days: int = OUTCOME_DAYS) -> DataFrame:
    """Adds ``outcome`` to rows of :func:`delistings_in_time`; ``latest`` is the time of the feed's last event."""
    waited = F.unix_micros(latest) - F.unix_micros("listed_at") > days * MICROS_PER_DAY
    return listed.withColumn("outcome", F.when(F.col("delisted_at").isNotNull(), "delisted")
                             .when(waited, "still_listed").otherwise("open"))


def bursts(events: DataFrame, days: int = BURST_DAYS) -> DataFrame:
    """Longest runs of a listing's events that follow each other within less than ``days``.

    One row per run of at least two events.  In a listing with very many events,
    the begin of its run reaches every event through day summaries, so they are
    not gathered in one task.
    """
    return by_listing(events.select("event_id", "listing_id", "event_time"), lambda own, whole: _bursts(own, whole, days))


def _bursts(events: DataFrame, whole: bool, days: int) -> DataFrame:
    times = distinct_events(events).withColumn("time", F.col("event_time"))
    joined = micros_between("before_time", "event_time") < days * MICROS_PER_DAY
    starts = (with_nearest(times, ORDER, ["time"], whole=whole)
              .withColumn("start", F.when(~F.coalesce(joined, F.lit(False)), F.col("event_time"))))
    return (with_nearest(starts, ORDER, ["start"], whole=whole)
            .groupBy("listing_id", F.coalesce("start", "before_start").alias("started_at"))
            .agg(F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("events"))
            .where("events > 1"))
