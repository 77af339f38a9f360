"""Reductions of the listing change feed.

The feed delivers ``listed``, ``price_changed`` and ``delisted`` events in
any order, some of them twice.  A listing's state is a fold over its events
ordered by ``(event_time, event_id)``; because "latest" is a maximum, the fold
is expressed as ``max(struct(event_time, event_id, ...))`` aggregates.  Those
are commutative, idempotent (a redelivered copy changes nothing) and combined
on every map task before the shuffle, so they need no per-listing sort, no
prior de-duplication and no single task per hot listing.  The same aggregate
runs unchanged as a Structured Streaming state update.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.functions.expressions import utc_week_start

# event_id given to a listing's base row: lower than every real event id,
# so a real event at the same time wins the tie.
BASE_EVENT_ID = -(2**63)

STATE_COLUMNS = ["listing_id", "status", "price", *S.EVENT_ATTRIBUTES, "updated_at"]

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def is_price_event() -> Column:
    return F.col("kind").isin(S.LISTED, S.PRICE_CHANGED) & F.col("price").isNotNull()


FOLD_COLUMNS = ["_latest", "_priced", "_listed"]
PART_COLUMNS = ["_base", *FOLD_COLUMNS]


def event_structs(events: DataFrame) -> DataFrame:
    """Per event, the three values a listing's state is the maximum of:
    the event itself, its price (price events only) and its attributes
    (listed events only), each led by ``(event_time, event_id)``."""
    return events.select(
        "listing_id",
        F.struct("event_time", "event_id", "kind").alias("_latest"),
        F.when(is_price_event(),
               F.struct("event_time", "event_id", "price")).alias("_priced"),
        F.when(F.col("kind") == S.LISTED,
               F.struct("event_time", "event_id", *S.EVENT_ATTRIBUTES)).alias("_listed"),
    )


def state_aggregates() -> list[Column]:
    """Maxima of :func:`event_structs` columns; ``max`` skips nulls."""
    return [F.max(c).alias(c) for c in FOLD_COLUMNS]


def fold(structs: DataFrame) -> DataFrame:
    """Folds event structs (or stored folds) into one row per listing."""
    return structs.groupBy("listing_id").agg(*state_aggregates())


def state_columns() -> list[Column]:
    """Projects a fold onto the state columns."""
    return [
        F.col("listing_id"),
        F.when(F.col("_latest.kind") == S.DELISTED, F.lit("delisted"))
         .otherwise(F.lit("active")).alias("status"),
        F.col("_priced.price").alias("price"),
        *[F.col(f"_listed.{a}").alias(a) for a in S.EVENT_ATTRIBUTES],
        F.col("_latest.event_time").alias("updated_at"),
    ]


def current_state(events: DataFrame) -> DataFrame:
    """Current state of every listing named in ``events``.

    status is 'delisted' when the latest event is a delisting, else 'active';
    price comes from the latest listed or price_changed event with a price;
    the attributes from the latest listed event; updated_at is the time of
    the latest event.  Ingestion time and file order play no part.
    """
    return fold(event_structs(events)).select(*state_columns())


def event_columns(events: DataFrame) -> DataFrame:
    return events.select("event_id", "listing_id", "kind", "event_time", "price",
                         *S.EVENT_ATTRIBUTES)


def base_and_feed(listings: DataFrame, events: DataFrame) -> DataFrame:
    """What a listing's state is made of, one row per listing in either table:
    its latest row in the listings (greatest listed_at, ties to the higher
    price, a null price lowest) and the fold of its events.

    Both sides are reduced to one row per listing first and are then
    partitioned by listing already, so the join needs no further shuffle.
    """
    base = listings.groupBy("listing_id").agg(
        F.max(F.struct("listed_at", "price", *S.EVENT_ATTRIBUTES)).alias("_base"))
    return base.join(fold(event_structs(event_columns(events))), "listing_id", "full_outer")


def newer_parts(stored: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows of ``parts`` that change what is ``stored``, merged with it."""
    both = parts.alias("new").join(stored.alias("old"), "listing_id", "left")
    merged = {c: F.greatest(f"new.{c}", f"old.{c}") for c in PART_COLUMNS}
    same = [merged[c].eqNullSafe(F.col(f"old.{c}")) for c in PART_COLUMNS]
    return (both.where(~reduce(and_, same))
            .select("listing_id", *[value.alias(c) for c, value in merged.items()]))


def merged_state(parts: DataFrame) -> DataFrame:
    """State columns of :func:`base_and_feed` rows, with the parts themselves
    in a column of their own.  The base row acts as a listed event at listed_at."""
    at = [F.col("_base.listed_at").alias("event_time"), F.lit(BASE_EVENT_ID).cast("long").alias("event_id")]
    base = {
        "_latest": F.when(F.col("_base").isNotNull(), F.struct(*at, F.lit(S.LISTED).alias("kind"))),
        "_priced": F.when(F.col("_base.price").isNotNull(), F.struct(*at, F.col("_base.price").alias("price"))),
        "_listed": F.when(F.col("_base").isNotNull(),
                          F.struct(*at, *[F.col(f"_base.{a}").alias(a) for a in S.EVENT_ATTRIBUTES])),
    }
    applied = parts.select("listing_id", F.struct(*PART_COLUMNS).alias("parts"),
                           *[F.greatest(base[c], F.col(c)).alias(c) for c in FOLD_COLUMNS])
    return applied.select(*state_columns(), "parts")


def upsert_state(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Listings merged with the change feed: one row per listing in either.
    Applying the same events a second time leaves the state unchanged."""
    return merged_state(base_and_feed(listings, events)).drop("parts")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id.  A repeated event_id always repeats the whole
    row, so any copy may be kept; the shuffle is on the well-spread id."""
    return events.dropDuplicates(["event_id"])


def weekly_new_listings(events: DataFrame) -> DataFrame:
    """Per city and UTC week (starting Monday) of event time: distinct
    ``listed`` events and the rounded mean of their prices.  A listing put
    back on the market is counted again in the week it returns."""
    listed = distinct_events(events.where(F.col("kind") == S.LISTED)
                             .select("event_id", "event_time", "city", "price"))
    return (listed.groupBy("city", utc_week_start("event_time").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("new_listings"),
                 F.bround(F.avg("price"), 2).alias("mean_price")))


def delivery_lateness(events: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per kind: distinct events, those delivered more than
    ``late_after_hours`` after they happened, and the largest delay in hours."""
    delay_h = ((F.unix_micros("ingested_at") - F.unix_micros("event_time"))
               / F.lit(_MICROS_PER_HOUR))
    return (distinct_events(events.select("event_id", "kind", "event_time", "ingested_at"))
            .withColumn("_delay_h", delay_h)
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum((F.col("_delay_h") > late_after_hours).cast("long")).alias("late_events"),
                 F.max("_delay_h").alias("max_delay_hours")))


def price_changes(events: DataFrame) -> DataFrame:
    """Per listing with at least one price change: the number of distinct
    price_changed events, the first and the latest price of its price events
    in (event_time, event_id) order, and the change between them in percent
    (null when the first price is 0)."""
    ev = distinct_events(events.select("event_id", "listing_id", "kind", "event_time", "price"))
    price_struct = F.when(is_price_event(), F.struct("event_time", "event_id", "price"))
    agg = ev.groupBy("listing_id").agg(
        F.sum((F.col("kind") == S.PRICE_CHANGED).cast("long")).alias("changes"),
        F.min(price_struct).alias("_first"),
        F.max(price_struct).alias("_last"),
    )
    first, last = F.col("_first.price"), F.col("_last.price")
    return agg.where(F.col("changes") > 0).select(
        "listing_id", "changes",
        first.alias("first_price"), last.alias("last_price"),
        F.when(first != 0, (last - first) / first * 100).alias("change_pct"),
    )


def market_spells(events: DataFrame) -> DataFrame:
    """Completed spells on the market: one row per delisting that follows a
    listing with no other delisting in between.

    Events of a listing are scanned in (event_time, event_id) order; a spell
    starts at the first 'listed' event after the previous delisting (or the
    start) and ends at the next delisting, which gives listed_at, delisted_at,
    the days between them and the city of the starting event.  The scan is
    distributed over range partitions of the ordered events, so a listing
    with a very large history is split across tasks (see
    :mod:`imobi.operators.scans`).
    """
    from imobi.operators.scans import market_spells_scan

    ev = distinct_events(events.select("event_id", "listing_id", "kind", "event_time", "city"))
    return market_spells_scan(ev)


def relisting_gaps(events: DataFrame) -> DataFrame:
    """Times off the market: one row per 'listed' event that follows a
    delisting of the same listing with no listing in between, from the first
    delisting after the listing was last on the market to its return, with
    the city of the returning listed event.  Uses the same distributed
    ordered scan as :func:`market_spells`."""
    from imobi.operators.scans import relisting_gaps_scan

    ev = distinct_events(events.select("event_id", "listing_id", "kind", "event_time", "city"))
    return relisting_gaps_scan(ev)


def relisted_by_city(events: DataFrame) -> DataFrame:
    """Per city of the returning listed event: returns to the market, the
    listings that returned, and the mean (rounded) and longest days they
    were off the market."""
    return relisting_gaps(events).groupBy("city").agg(
        F.count(F.lit(1)).alias("relistings"),
        F.countDistinct("listing_id").alias("listings"),
        F.bround(F.avg("days_off_market"), 2).alias("mean_days_off"),
        F.max("days_off_market").alias("max_days_off"),
    )


def active_by_city(events: DataFrame) -> DataFrame:
    """Per city of the listings' latest listed attributes: listings active
    and delisted now, and the mean current price of the active ones."""
    state = current_state(events)
    active = F.col("status") == "active"
    return state.groupBy("city").agg(
        F.sum(active.cast("long")).alias("active_listings"),
        F.sum((~active).cast("long")).alias("delisted_listings"),
        F.bround(F.avg(F.when(active, F.col("price"))), 2).alias("mean_active_price"),
    )


def market_time_by_city(events: DataFrame) -> DataFrame:
    """Per city of the listing event that opened each spell: completed
    spells, their mean and longest days on the market (mean rounded)."""
    return market_spells(events).groupBy("city").agg(
        F.count(F.lit(1)).alias("spells"),
        F.bround(F.avg("days_on_market"), 2).alias("mean_days"),
        F.max("days_on_market").alias("max_days"),
    )
