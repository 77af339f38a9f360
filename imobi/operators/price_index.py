"""A price index per city from repeated prices of the same listings.

The logarithm of a price is a constant of the listing plus an effect of its city
and month, fitted by least squares.  The listings' constants drop out of the
normal equations, which leaves one small system per city with an unknown per
month.  Spark adds up its coefficients; only they reach the task that solves it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imobi.functions.expressions import utc_date
from imobi.operators.changes import is_price_event
from imobi.operators.places import with_standard_places


def listing_cities(listings: DataFrame) -> DataFrame:
    """Each listing's latest city, in its standard spelling."""
    rows = with_standard_places(listings.select("listing_id", "listed_at", "city", "district")).where("city is not null")
    return (rows.groupBy("listing_id").agg(F.min(F.struct(-F.unix_micros("listed_at"), "city")).alias("latest"))
            .select("listing_id", "latest.city"))


def _connected(linked: np.ndarray) -> np.ndarray:
    """The first month that each month is connected to, through any chain of links."""
    first = np.arange(len(linked))
    while True:
        least = np.where(linked, first[None, :], len(linked)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def _solved(equations: pd.DataFrame) -> pd.DataFrame:
    months, column = np.unique(equations["other"], return_inverse=True)
    row = np.searchsorted(months, equations["month"])
    matrix = np.zeros((len(months), len(months)))
    matrix[row, column] = equations["weight"]
    target = np.zeros(len(months))
    own = row == column
    target[row[own]] = equations["excess"][own]
    linked = np.eye(len(months), dtype=bool)
    linked[row, column] = True
    base = _connected(linked)
    effects = np.zeros(len(months))
    for start in np.unique(base):
        rest = np.flatnonzero((base == start) & (np.arange(len(months)) != start))
        effects[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], target[rest])
    return pd.DataFrame({"city": equations["city"].iloc[0], "month": months, "base_month": months[base],
                         "price_index": 100 * np.exp(effects)})


def price_index(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Price level per city and UTC month, with the earliest connected month as 100.

    Months are connected if a listing has prices in both, or through a chain of
    such pairs.  Prices come from listings rows and from the feed; equal ones of
    a listing at the same moment count once.  Only months in which a listing
    with prices in several months has one are returned.
    """
    prices = (listings.select("listing_id", F.col("listed_at").alias("at"), "price")
              .unionByName(events.where(is_price_event()).select("listing_id", F.col("event_time").alias("at"), "price"))
              .where("price > 0").distinct())
    monthly = (prices.groupBy("listing_id", F.date_format(utc_date("at"), "yyyy-MM").alias("month"))
               .agg(F.count("*").alias("n"), F.sum(F.log("price")).alias("total")))
    of_listing = Window.partitionBy("listing_id")  # a row per month
    repeated = (monthly.withColumns({"months": F.count("*").over(of_listing), "all": F.sum("n").over(of_listing),
                                     "mean": F.sum("total").over(of_listing) / F.sum("n").over(of_listing),
                                     "others": F.collect_list(F.struct("month", "n")).over(of_listing)})
                .where("months > 1").join(listing_cities(listings), "listing_id"))
    same = F.col("month") == F.col("other.month")
    weight = F.when(same, F.col("n")).otherwise(0) - F.col("n") * F.col("other.n") / F.col("all")
    excess = F.when(same, F.col("total") - F.col("n") * F.col("mean")).otherwise(0.0)
    equations = (repeated.withColumn("other", F.explode("others"))
                 .groupBy("city", "month", F.col("other.month").alias("other"))
                 .agg(F.sum(weight).alias("weight"), F.sum(excess).alias("excess")))
    return equations.groupBy("city").applyInPandas(_solved, "city string, month string, base_month string, price_index double")
