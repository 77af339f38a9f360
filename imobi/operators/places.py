"""Place names that differ only in case, accents, outer spaces or Unicode form.

Names are normalized once per distinct spelling, never once per row.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imobi.operators.components import components
from imobi.operators.joins import join_small_side

PROPERTY_NUMBERS = ["area_m2", "bedrooms", "bathrooms", "year_built", "distance_km"]
_SLOPES = ["log_area", *PROPERTY_NUMBERS[1:]]


def place_key(name: str) -> str:
    """The text that all spellings of a place share."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return "".join(letters).strip(" ").lower()


def _normalized(names: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"key": names.map(place_key),
                         "composed": names.map(lambda n: unicodedata.normalize("NFC", n).strip(" "))})


def _spellings(listings: DataFrame, column: str) -> DataFrame:
    """One row per spelling in ``column``: spelling, n, key and composed."""
    normalized = F.pandas_udf(_normalized, "key string, composed string")
    return (listings.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("name", normalized("spelling")).select("spelling", "n", "name.*"))


def _replaced(listings: DataFrame, column: str, names: DataFrame, to: str) -> DataFrame:
    """``listings`` with ``to`` looked up by the spelling in ``column``."""
    names = names.toDF("_spelling", "_name")
    joined = join_small_side(listings, names, F.col(column) == F.col("_spelling"), how="left")
    return joined.withColumn(to, F.col("_name")).drop("_spelling", "_name")


def with_place_keys(listings: DataFrame, columns: tuple[str, ...] = ("city", "district")) -> DataFrame:
    """Adds ``<column>_key``, equal for all spellings of a place."""
    for column in columns:
        listings = _replaced(listings, column, _spellings(listings, column).select("spelling", "key"), f"{column}_key")
    return listings


def with_standard_places(listings: DataFrame) -> DataFrame:
    """The listings with each city and each district in its most frequent
    spelling, composed and without outer spaces; ties go to the first in code
    point order.  Nulls stay null."""
    for column in ("city", "district"):
        spellings = _spellings(listings, column)
        counted = spellings.groupBy("key", "composed").agg(F.sum("n").alias("n"))
        standard = counted.groupBy("key").agg(F.min(F.struct(-F.col("n"), "composed")).alias("best"))
        names = spellings.join(standard, "key").select("spelling", "best.composed")
        listings = _replaced(listings, column, names, column)
    return listings


def same_properties(listings: DataFrame) -> DataFrame:
    """Listings under different identifiers that offer the same property.

    Rows are linked when place and all numbers agree; links chain.  Each group
    of equal rows links its listings to the smallest one only.  Returns
    listing_id, property_id (smallest listing of the property) and
    property_listings, for properties with two or more listings.
    """
    keys = ["city_key", "district_key", *PROPERTY_NUMBERS]
    rows = (with_place_keys(listings.select("listing_id", "city", "district", *PROPERTY_NUMBERS))
            .dropna(subset=keys).select("listing_id", *keys).distinct())
    smallest = rows.groupBy(*keys).agg(F.min("listing_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    links = rows.join(smallest.where("n > 1"), keys).select("listing_id", "first_id")
    members = components(links).toDF("listing_id", "property_id")
    sizes = members.groupBy("property_id").agg((F.count(F.lit(1)) + 1).alias("property_listings"))
    firsts = sizes.select(F.col("property_id").alias("listing_id"), "property_id", "property_listings")
    return (members.join(sizes, "property_id").select("listing_id", "property_id", "property_listings")
            .unionByName(firsts))


def missing_prices(listings: DataFrame) -> DataFrame:
    """Estimated prices of complete listings rows without one.

    Least squares of log price on log area, bedrooms, bathrooms, year and
    distance, with a constant per city.  The constants drop out when each
    city is centered on its own means, so the fit needs one aggregate per city
    and a system of five equations.
    """
    rows = (with_place_keys(listings.select("listing_id", "listed_at", "city", "price", *PROPERTY_NUMBERS), ("city",))
            .dropna(subset=["city_key", *PROPERTY_NUMBERS]).where("area_m2 > 0")
            .withColumn("log_area", F.log("area_m2")))
    fitted = rows.where("price > 0").withColumn("log_price", F.log("price"))
    pairs = [(a, b) for i, a in enumerate(_SLOPES) for b in [*_SLOPES[i:], "log_price"]]
    cities = fitted.groupBy("city_key").agg(
        *[(F.covar_pop(a, b) * F.count(F.lit(1))).alias(f"{a}*{b}") for a, b in pairs],
        *[F.avg(c).alias(f"mean_{c}") for c in [*_SLOPES, "log_price"]])
    sums = cities.agg(*[F.coalesce(F.sum(F.col(f"`{a}*{b}`")), F.lit(0.0)).alias(f"{a}*{b}") for a, b in pairs]).first()
    products = np.array([[sums[f"{a}*{b}" if _SLOPES.index(a) <= _SLOPES.index(b) else f"{b}*{a}"]
                          for b in _SLOPES] for a in _SLOPES])
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1
    target = np.array([sums[f"{a}*log_price"] for a in _SLOPES]) / scale
    slopes = np.linalg.lstsq(products / np.outer(scale, scale), target, rcond=1e-12)[0] / scale
    fit = F.col("mean_log_price")
    for name, slope in zip(_SLOPES, slopes):
        fit = fit + float(slope) * (F.col(name) - F.col(f"mean_{name}"))
    means = cities.select("city_key", *[f"mean_{c}" for c in [*_SLOPES, "log_price"]])
    return (join_small_side(rows.where("price is null"), means, "city_key")
            .select("listing_id", "listed_at", F.exp(fit).alias("estimated_price")))
