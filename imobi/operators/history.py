"""What was true of a listing before, after and between its events.

A window over all events of a listing puts a listing with very many events
into one task.  The events of such a busy listing are cut into UTC days:
windows run inside a day, and what earlier days hand over is taken from one
summary row per listing and day.  All other listings can be kept whole, which
takes a single shuffle for any number of steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.functions.expressions import utc_date
from imobi.operators.changes import distinct_events, is_price_event
from imobi.operators.joins import join_small_side
from imobi.session import ensure_spark_checkpoint_dir

BUSY_EVENTS = 1000  # about as many events make a listing busy
_SAMPLED = 0.02


def by_listing(events: DataFrame, steps: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """What ``steps`` derives from the events of each listing.

    ``steps`` gets events and whether their listings can be kept whole.  Busy
    listings, looked for in a sample, have to be spread out instead.  The sample
    decides where a listing is worked on, never the result.
    """
    ensure_spark_checkpoint_dir(events.sparkSession)
    busy = (events.select("listing_id").dropna().sample(_SAMPLED, seed=1)
            .groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= BUSY_EVENTS * _SAMPLED).select("listing_id").checkpoint())
    if busy.isEmpty():
        return steps(events, True)
    others, spread = (join_small_side(events, busy, "listing_id", how=how, materialize=False) for how in ("left_anti", "left_semi"))
    return steps(others, True).unionByName(steps(spread, False))


def with_nearest(rows: DataFrame, order: Sequence[str], columns: Sequence[str],
                 after: bool = False, whole: bool = False) -> DataFrame:
    """Adds, for each of ``columns``, its last non-null value in the listing's
    rows before this one, as ``before_<column>``; with ``after``, its first
    non-null value in the rows behind, as ``after_<column>``.

    ``order`` must be unique within a listing and start with a timestamp.  With
    ``whole``, every listing is small enough for a window.
    """
    def ordered(*names):
        return [F.col(c).desc() if after else F.col(c).asc() for c in names]

    prefix = "after" if after else "before"
    if whole:
        past = (Window.partitionBy("listing_id").orderBy(*ordered(*order))
                .rowsBetween(Window.unboundedPreceding, -1))
        return (rows.select("*", *[F.last(c, ignorenulls=True).over(past).alias(f"{prefix}_{c}") for c in columns])
                .dropna(subset=["listing_id", order[0]]))
    nearest = F.min if after else F.max
    rows = rows.withColumn("_day", utc_date(order[0]))
    days = rows.groupBy("listing_id", "_day").agg(
        *[nearest(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value")))).alias(c)
          for c in columns])
    past_days = (Window.partitionBy("listing_id").orderBy(*ordered("_day"))
                 .rowsBetween(Window.unboundedPreceding, -1))
    handed_over = days.select("listing_id", "_day", *[
        F.last(F.col(f"{c}.value"), ignorenulls=True).over(past_days).alias(f"_far_{c}") for c in columns])
    same_day = (Window.partitionBy("listing_id", "_day").orderBy(*ordered(*order))
                .rowsBetween(Window.unboundedPreceding, -1))
    near = rows.select("*", *[F.last(c, ignorenulls=True).over(same_day).alias(f"_near_{c}") for c in columns])
    return (near.join(handed_over, ["listing_id", "_day"])
            .select(*[c for c in rows.columns if c != "_day"],
                    *[F.coalesce(f"_near_{c}", f"_far_{c}").alias(f"{prefix}_{c}") for c in columns]))


def listing_periods(events: DataFrame) -> DataFrame:
    """Every past state of each listing with its period of validity.

    One row per longest period of unchanged status and price: listing_id,
    valid_from, valid_to (start of the next period, null for the last), status
    and price.  Events at the same moment give one state, so no period is empty.
    """
    return by_listing(events, _periods)


def _periods(events: DataFrame, whole: bool) -> DataFrame:
    if whole:
        events = events.repartition("listing_id")  # serves all steps below
    moments = (events.groupBy("listing_id", "event_time")
               .agg(F.max(F.struct("event_id", "kind")).alias("latest"),
                    F.max(F.when(is_price_event(), F.struct("event_id", "price"))).alias("priced"))
               .select("listing_id", "event_time", F.col("priced.price").alias("price"),
                       F.when(F.col("latest.kind") == S.DELISTED, "delisted").otherwise("active").alias("status")))
    states = (with_nearest(moments, ["event_time"], ["price", "status"], whole=whole)
              .withColumn("price", F.coalesce("price", "before_price")))
    same = F.col("status").eqNullSafe(F.col("before_status")) & F.col("price").eqNullSafe(F.col("before_price"))
    starts = (states.where(~same)
              .select("listing_id", F.col("event_time").alias("valid_from"), "status", "price"))
    return (with_nearest(starts.withColumn("start", F.col("valid_from")), ["valid_from"], ["start"], after=True, whole=whole)
            .select("listing_id", "valid_from", F.col("after_start").alias("valid_to"), "status", "price"))


def price_drops_before_delisting(events: DataFrame) -> DataFrame:
    """Per city of the opening listed event: completed spells on the market,
    the share of them that ended below their opening price, and the mean drop.

    A spell runs from the first listed event after a delisting to the next
    delisting; prices before that listed event do not belong to it.
    """
    order = ["event_time", "event_id"]
    marked = distinct_events(events.select("event_id", "listing_id", "kind", "event_time", "price", "city")).select(
        "*", F.when(F.col("kind").isin(S.LISTED, S.DELISTED), F.col("kind")).alias("mark"),
        F.when(F.col("kind") == S.DELISTED, F.col("event_id")).alias("delisting"))
    listed = F.col("kind") == S.LISTED
    in_spell = with_nearest(marked, order, ["mark", "delisting"]).where(
        listed | (F.col("before_mark") == S.LISTED))
    price = F.when(is_price_event(), F.struct(*order, "price"))
    spells = (in_spell.groupBy("listing_id", "before_delisting")
              .agg(F.min(F.when(listed, F.struct(*order, "city"))).alias("opening"),
                   F.min(price).alias("first"), F.max(price).alias("last"),
                   F.max(F.col("kind") == S.DELISTED).alias("completed"))
              .where("completed"))
    drop = F.col("first.price") - F.col("last.price")
    return (spells.select(F.col("opening.city").alias("city"), F.when(drop > 0, drop).alias("drop"))
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("completed_spells"),
                 (F.count("drop") / F.count(F.lit(1))).alias("drop_share"),
                 F.avg("drop").alias("mean_drop")))


def month_end_stock(events: DataFrame) -> DataFrame:
    """Listings on the market at the end of every UTC month, and their mean
    asking price, per city of their latest listed event.

    Events are first reduced to one row per listing and month with events;
    that row then stands for the months up to the listing's next one.
    """
    day = utc_date("event_time")
    month = F.year(day) * 12 + F.month(day) - 1
    order = ["event_time", "event_id"]
    last_month = events.agg(F.max(month)).first()[0]
    facts = {"latest": F.struct(*order, "kind"),
             "priced": F.when(is_price_event(), F.struct(*order, "price")),
             "listed": F.when(F.col("kind") == S.LISTED, F.struct(*order, "city"))}
    months = (events.groupBy("listing_id", month.alias("month"))
              .agg(*[F.max(fact).alias(name) for name, fact in facts.items()]))
    by_month = Window.partitionBy("listing_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    stock = (months.select("month", F.lead("month").over(by_month).alias("next"),
                           *[F.max(name).over(so_far).alias(name) for name in facts])
             .where(F.col("latest.kind") != S.DELISTED)
             .select(F.explode(F.sequence("month", F.coalesce(F.col("next") - 1, F.lit(last_month).cast("int")))).alias("month"),
                     F.col("listed.city").alias("city"), F.col("priced.price").alias("price")))
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return (stock.groupBy("month", "city")
            .agg(F.count(F.lit(1)).alias("active_listings"), F.avg("price").alias("mean_price"))
            .select(label.alias("month"), "city", "active_listings", "mean_price"))


def prices_before_publication(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Every listings row with the price that the feed last gave before ``listed_at``.

    Both tables are lined up by listing and time, a row before events of the
    same moment, and each row takes the nearest price behind it.
    """
    no_quote = F.lit(None).cast("struct<price: double, at: timestamp>")
    rows = listings.select("listing_id", F.col("listed_at").alias("at"), F.lit(0).alias("is_event"),
                           F.lit(0).cast("bigint").alias("event_id"), "price", no_quote.alias("quote"))
    quotes = events.where(is_price_event()).select(
        "listing_id", F.col("event_time").alias("at"), F.lit(1).alias("is_event"), "event_id",
        F.lit(None).cast("double").alias("price"), F.struct("price", F.col("event_time").alias("at")).alias("quote"))
    return (with_nearest(rows.unionByName(quotes), ["at", "is_event", "event_id"], ["quote"]).where("is_event = 0")
            .select("listing_id", F.col("at").alias("listed_at"), "price",
                    F.col("before_quote.price").alias("previous_price"), F.col("before_quote.at").alias("previous_at")))


def share_still_listed(events: DataFrame) -> DataFrame:
    """Per city, the share of listings still on the market after each number of days
    at which one left it.

    Spells that have not ended count as long as they were seen: at every length,
    the share that left is taken of the spells that lasted at least as long.
    """
    listed, delisted = F.col("kind") == S.LISTED, F.col("kind") == S.DELISTED
    latest = F.lit(events.agg(F.max(F.unix_micros("event_time"))).first()[0]).cast("bigint")
    marked = (distinct_events(events.select("event_id", "listing_id", "kind", "event_time", "city").where(listed | delisted))
              .withColumn("delisting", F.when(delisted, F.col("event_id"))))
    spells = (with_nearest(marked, ["event_time", "event_id"], ["delisting"])
              .groupBy("listing_id", "before_delisting")
              .agg(F.min(F.when(listed, F.struct("event_time", "event_id", "city"))).alias("opening"),
                   F.max(F.when(delisted, F.unix_micros("event_time"))).alias("end"))
              .where("opening is not null"))
    micros = F.coalesce("end", latest) - F.unix_micros("opening.event_time")
    lengths = (spells.select(F.col("opening.city").alias("city"), F.floor(micros / 86_400_000_000).cast("int").alias("day"), "end")
               .groupBy("city", "day").agg(F.count(F.lit(1)).alias("spells"), F.count("end").alias("delisted")))
    by_day = Window.partitionBy("city").orderBy("day")  # a row per length, however many spells
    longer = by_day.rowsBetween(0, Window.unboundedFollowing)
    return (lengths.withColumn("at_risk", F.sum("spells").over(longer)).where("delisted > 0")
            .select("city", "day", "at_risk", "delisted",
                    F.product(1 - F.col("delisted") / F.col("at_risk")).over(by_day).alias("share_still_listed")))
