"""The most similar priced listings of every listing, without comparing a whole city.

Listings of one city are points, and their difference is the sum of the
distances along each attribute.  Points are dealt to tiles, rectangles of area
and distance from the center that hold about equally many priced points.  Every
point is first compared with those of its own tile.  What it finds there bounds
how far its comparables can be, so a second comparison with just the other tiles
within that reach completes them, however unevenly the listings are spread.
Points whose reach ends in their own tile are done after the first comparison.
Listings with equal attributes are one point, so any number of them costs no
more than one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imobi.operators.joins import join_small_side
from imobi.operators.places import with_place_keys
from imobi.session import ensure_spark_checkpoint_dir

ATTRIBUTES = ["area_m2", "bedrooms", "bathrooms", "distance_km"]
COMPARABLES = 5
AREA_UNIT = 10  # m2 that count as much as one room or kilometre
TILE_POINTS = 1000
MOST_CUTS = 256  # strips of a city, and tiles of a strip
ROUNDING = 2e-6  # differences are compared after rounding to six decimals
_COMPARED_AT_ONCE = 1 << 16

_POINT = ["city_key", *ATTRIBUTES]
_NEAREST = "nearest array<struct<difference: double, comparable_id: bigint, comparable_price: double>>"


def latest_versions(listings: DataFrame) -> DataFrame:
    """Each listing's latest row; ties go to the greatest values, nulls being the least."""
    columns = ["listed_at", "price", "city", *ATTRIBUTES]
    return listings.groupBy("listing_id").agg(F.max(F.struct(*columns)).alias("latest")).select("listing_id", "latest.*")


def _cuts(points: DataFrame, keys: list[str], column: str, parts: Column) -> DataFrame:
    """Per ``keys``, the values that split ``column`` into ``parts`` of about equal size, none of them empty."""
    shares = [i / MOST_CUTS for i in range(1, MOST_CUTS)]
    wanted = F.least(F.ceil(parts), F.lit(MOST_CUTS))

    def needed(value: Column, i: Column) -> Column:
        return (F.floor((i + 1) * F.col("parts") / MOST_CUTS) > F.floor(i * F.col("parts") / MOST_CUTS)) & (value < F.col("top"))

    return (points.groupBy(*keys).agg(F.percentile_approx(column, shares).alias("values"), F.max(column).alias("top"), F.count("*").alias("n"))
            .withColumn("parts", wanted).select(*keys, F.array_distinct(F.filter("values", needed)).alias(f"{column}_cuts")).checkpoint())


def _part(value: Column, cuts: str) -> Column:
    """The number of the part that holds ``value``."""
    return F.size(F.filter(cuts, lambda cut: cut < value))


def _to_border(value: Column, cuts: str, part: str) -> Column:
    """How far ``value`` lies from the nearest end of a part, negative outside of it; null if the part has no end."""
    return F.least(value - F.get(cuts, F.col(part) - 1), F.get(cuts, F.col(part)) - value)


def _nearest(count: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the ``count`` nearest offers in a tile for its rows with a reach, none beyond it."""
    def nearest(tile: pa.Table) -> pa.Table:
        asking = tile.filter(pc.is_valid(tile["reach"]))
        offering = tile.filter(pc.greater(pc.list_value_length(tile["offers"]), 0))
        offers = offering["offers"].combine_chunks()
        held = pc.list_value_length(offers).to_numpy(zero_copy_only=False)
        starts = np.cumsum(held) - held
        ids, prices = (part.to_numpy(zero_copy_only=False) for part in offers.flatten().flatten())
        theirs = [offering[name].to_numpy() for name in ATTRIBUTES]
        reach = asking["reach"].to_numpy()
        own = [asking[name].to_numpy() for name in ATTRIBUTES]
        sizes, parts = [], []
        step = max(1, _COMPARED_AT_ONCE // max(1, len(held)))
        for first in range(0, len(reach), step):
            some = slice(first, first + step)
            apart = np.abs(own[0][some, None] - theirs[0]) / AREA_UNIT
            for a, b in zip(own[1:], theirs[1:]):
                apart += np.abs(a[some, None] - b)
            within = reach[some]
            if len(held) > count and np.isinf(within).any():
                # The least of each of several heaps bound the nearest offers as well, and are fewer to order.
                heaps = max(count, len(held) // 16)
                least = apart[:, :len(held) // heaps * heaps].reshape(len(apart), -1, heaps).min(axis=1)
                within = np.minimum(within, np.partition(least, count - 1, axis=1)[:, count - 1])
            row, point = np.nonzero(apart <= within[:, None] + ROUNDING)
            # Every offer of the points found, as their ties go to the smallest identifier.
            each = np.repeat(np.arange(len(row)), held[point])
            nth = np.arange(len(each)) - np.repeat(np.cumsum(held[point]) - held[point], held[point])
            offer = starts[point][each] + nth
            difference = np.floor(apart[row, point] * 1e6 + 0.5)[each] / 1e6
            order = np.lexsort((ids[offer], difference, row[each]))
            found = np.bincount(row[each], minlength=len(within))
            best = order[np.arange(len(order)) - np.repeat(np.cumsum(found) - found, found) < count]
            sizes.append(np.minimum(found, count))
            parts.append((difference[best], ids[offer[best]], prices[offer[best]]))
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        values = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0), np.zeros(0, np.int64), np.zeros(0)]
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(column) for column in values], ["difference", "comparable_id", "comparable_price"]))
        listing_ids = asking["listing_ids"].cast(pa.list_(pa.int64()))
        return asking.select([*_POINT, "strip", "tile", "margin"]).append_column("listing_ids", listing_ids).append_column("nearest", lists)
    return nearest


def comparable_listings(listings: DataFrame, count: int = COMPARABLES) -> DataFrame:
    """For every listing, the ``count`` other priced ones of its city that differ least.

    The difference adds up those of area (per 10 m2), bedrooms, bathrooms and
    distance from the center, rounded to six decimals; ties go to the smaller
    identifier.  Listings without a city or one of these attributes take no part.
    Returns listing_id, rank, comparable_id, difference and comparable_price.
    """
    ensure_spark_checkpoint_dir(listings.sparkSession)
    latest = latest_versions(listings).checkpoint()
    rows = (with_place_keys(latest, ("city",)).dropna(subset=_POINT)
            .select("listing_id", F.when(F.col("price") > 0, F.col("price")).alias("price"), *_POINT))
    # A point offers its smallest identifiers: one more than wanted, as a listing is not its own comparable.
    wanted = count + 1
    of_point = Window.partitionBy(*_POINT).orderBy("unpriced", "listing_id")
    first = of_point.rowsBetween(Window.currentRow, count)
    offer = F.when(F.col("price").isNotNull(), F.struct("listing_id", "price"))
    points = (rows.withColumn("unpriced", F.col("price").isNull())
              .withColumn("nth", F.row_number().over(of_point)).where(F.col("nth") <= wanted)
              .select(*_POINT, "nth", F.collect_list("listing_id").over(first).alias("listing_ids"),
                      F.collect_list(offer).over(first).alias("offers"))
              .where("nth = 1").drop("nth").checkpoint())

    offering = points.where(F.size("offers") > 0)
    strips = _cuts(offering, ["city_key"], "area_m2", F.sqrt(F.col("n") / TILE_POINTS))
    in_strips = join_small_side(points, strips, "city_key", materialize=False).withColumn("strip", _part(F.col("area_m2"), "area_m2_cuts"))
    tiles = _cuts(in_strips.where(F.size("offers") > 0), ["city_key", "strip"], "distance_km", F.col("n") / TILE_POINTS)
    area, distance, reach = F.col("area_m2"), F.col("distance_km"), F.col("reach")
    margin = F.least(_to_border(area, "area_m2_cuts", "strip") / AREA_UNIT, _to_border(distance, "distance_km_cuts", "tile"))
    placed = (join_small_side(in_strips, tiles, ["city_key", "strip"], materialize=False)
              .withColumn("tile", _part(distance, "distance_km_cuts"))
              .select(*_POINT, "strip", "tile", margin.alias("margin"), "listing_ids", "offers", F.lit(float("inf")).alias("reach")))

    columns = ", ".join(f"{name} {kind}" for name, kind in placed.drop("offers", "reach").dtypes)

    def compared(dealt: DataFrame) -> DataFrame:
        return dealt.groupBy("city_key", "strip", "tile").applyInArrow(_nearest(wanted), f"{columns}, {_NEAREST}")

    near = compared(placed).checkpoint()
    farthest = F.coalesce(F.get("nearest", F.lit(count))["difference"], F.lit(float("inf"))) + ROUNDING
    complete = F.coalesce(farthest < F.col("margin"), F.lit(True))
    asking = near.where(~complete).select(*_POINT, F.col("strip").alias("own_strip"), F.col("tile").alias("own_tile"), farthest.alias("reach"))
    wide = reach * AREA_UNIT
    left = reach - F.greatest(F.lit(0.0), -_to_border(area, "area_m2_cuts", "strip") / AREA_UNIT)
    visits = (join_small_side(asking, strips, "city_key", materialize=False)
              .withColumn("strip", F.explode(F.sequence(_part(area - wide, "area_m2_cuts"), _part(area + wide, "area_m2_cuts"))))
              .withColumn("left", left))
    visits = (join_small_side(visits, tiles, ["city_key", "strip"], materialize=False)
              .withColumn("tile", F.explode(F.sequence(_part(distance - F.col("left"), "distance_km_cuts"),
                                                       _part(distance + F.col("left"), "distance_km_cuts"))))
              .where((F.col("strip") != F.col("own_strip")) | (F.col("tile") != F.col("own_tile"))))
    nothing = {name: F.lit(None).cast(kind) for name, kind in [("reach", "double"), ("margin", "double"), ("listing_ids", "array<bigint>")]}
    others = placed.where(F.size("offers") > 0).withColumns(nothing)
    farther = compared(others.unionByName(visits.select(*_POINT, "strip", "tile", "reach"), allowMissingColumns=True))

    # Only lists that another tile can change are brought together.
    lists = [*_POINT, "listing_ids", "nearest"]
    merged = (near.where(~complete).select(lists).unionByName(farther.where(F.size("nearest") > 0).select(lists))
              .groupBy(*_POINT).agg(F.first("listing_ids", ignorenulls=True).alias("listing_ids"),
                                    F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, wanted).alias("nearest")))
    found = near.where(complete).select(lists).unionByName(merged)
    # A point names all of its listings unless it has very many equal ones; those are looked up.
    named = F.size("listing_ids") < wanted
    many = join_small_side(rows.select("listing_id", *_POINT), points.where(~named).select(_POINT), _POINT, how="left_semi", materialize=False)
    of_listing = (found.where(named).select(F.explode("listing_ids").alias("listing_id"), "nearest")
                  .unionByName(many.join(found.where(~named), _POINT).select("listing_id", "nearest")))
    other = F.filter("nearest", lambda near: near["comparable_id"] != F.col("listing_id"))
    return (of_listing.select("listing_id", F.posexplode(F.slice(other, 1, count)).alias("nth", "near"))
            .select("listing_id", (F.col("nth") + 1).alias("rank"), "near.comparable_id", "near.difference", "near.comparable_price"))
