"""Each generic operator applied to the listings table, runnable by name.

Every function takes a session and the folder holding the listing tables and
returns the operator's result over the whole listings table with the market
defaults (thresholds of the ten jobs).  They show how the operators of
:mod:`imobi.operators` and :mod:`imobi.functions` compose, and give each one
a checkable answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.functions import expressions as X
from imobi.operators import aggregates as A
from imobi.operators import filters as FL
from imobi.operators import ordering as O
from imobi.plans import reports as R
from imobi.plans import series as SE
from imobi.sources.tables import read_listings


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, data_dir)


# Projections and filters -----------------------------------------------------

def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id, city, district and price of every row."""
    return FL.select_columns(_listings(spark, data_dir), ["listing_id", "city", "district", "price"])


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its location label appended."""
    return FL.derive_column(_listings(spark, data_dir), "location", X.location_label())


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at least three bathrooms."""
    return FL.filter_compare(_listings(spark, data_dir), "bathrooms", ">=", S.MIN_BATHROOMS)


def filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows over 100 m2 and priced over 1,000,000."""
    return FL.filter_all(_listings(spark, data_dir),
                         [F.col("area_m2") > S.LARGE_AREA_OVER,
                          F.col("price") > S.EXPENSIVE_PRICE_OVER])


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows priced from 500,000 to 800,000 inclusive."""
    return FL.filter_between(_listings(spark, data_dir), "price", S.MID_PRICE_LOW,
                             S.MID_PRICE_HIGH)


def split_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows labelled near (< 5 km) or far (> 5 km) in column zone."""
    return FL.split_by_threshold(_listings(spark, data_dir), "distance_km", S.CENTER_KM,
                                 (S.NEAR, S.FAR), "zone")


def split_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows labelled below, within or above 500,000-800,000 in price_band."""
    return FL.split_by_range(_listings(spark, data_dir), "price", S.MID_PRICE_LOW,
                             S.MID_PRICE_HIGH, (S.BELOW, S.WITHIN, S.ABOVE), "price_band")


# Aggregations ------------------------------------------------------------------

def global_mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and its rounded sample deviation over the whole table."""
    return A.global_mean_stddev(_listings(spark, data_dir), "price")


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a city per city."""
    return A.group_count(_listings(spark, data_dir), "city")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean price per city."""
    return A.group_mean(_listings(spark, data_dir), "city", "price", scale=2)


def group_mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and sample deviation per city, unrounded."""
    return A.group_mean_stddev(_listings(spark, data_dir), "city", "price")


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest price per city, rounded."""
    return A.group_min_max(_listings(spark, data_dir), "city", "price")


# Sorts and top-k ---------------------------------------------------------------

def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row, priciest first, ties by listing_id."""
    return O.sort_rows(_listings(spark, data_dir), "price", descending=True,
                       tiebreak=["listing_id"])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five priciest rows."""
    return O.top_k(_listings(spark, data_dir), "price", 5, tiebreak=["listing_id"])


def bottom_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cheapest rows, unpriced rows first."""
    return O.bottom_k(_listings(spark, data_dir), "price", 5, tiebreak=["listing_id"])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows by listing_id, then listed_at."""
    return O.preview_rows(_listings(spark, data_dir), ["listing_id", "listed_at"], 20)


# Scalar functions ---------------------------------------------------------------

def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id with its 'city, district' label."""
    return _listings(spark, data_dir).select("listing_id", X.location_label().alias("location"))


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id with area_m2 / 8 rounded half-even to 2 decimals (the
    division produces many ties)."""
    return _listings(spark, data_dir).select(
        "listing_id", X.round_half_even(F.col("area_m2") / 8, 2).alias("rounded"))


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id with its bedroom count as a double."""
    return _listings(spark, data_dir).select("listing_id",
                                             X.cast_double("bedrooms").alias("bedrooms"))


def band_by_upper_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its bedroom band appended."""
    return _listings(spark, data_dir).withColumn("bedroom_band", X.bedroom_band())


# The market reports, without publishing tables ------------------------------

def large_expensive_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large expensive listings per city; the null city shows 0."""
    return R.large_expensive_by_city(_listings(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, unrounded, and its sample deviation, rounded."""
    return R.price_summary(_listings(spark, data_dir))


def price_by_center_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and deviation per zone and city, labelled in one pass."""
    return R.price_by_center_zone(_listings(spark, data_dir))


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per price band and city; the null city shows 0."""
    return R.price_band_counts(_listings(spark, data_dir))


def bedrooms_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bedroom count, unrounded, and its sample deviation, rounded."""
    return R.bedrooms_summary(_listings(spark, data_dir))


def recent_premium_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent premium listings per 'city, district' location."""
    return R.recent_premium_by_location(_listings(spark, data_dir))


def multi_bath_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and deviation per city of listings with enough bathrooms."""
    return R.multi_bath_price_by_city(_listings(spark, data_dir))


def area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean floor area, unrounded, and its sample deviation, rounded."""
    return R.area_summary(_listings(spark, data_dir))


def priciest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five locations with the highest rounded mean price."""
    return (R.extremes(R.price_by_location(_listings(spark, data_dir)))
            .where(F.col("series") == "priciest").drop("series"))


def cheapest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five locations with the lowest rounded mean price (no prices first)."""
    return (R.extremes(R.price_by_location(_listings(spark, data_dir)))
            .where(F.col("series") == "cheapest").drop("series"))


def price_by_bedroom_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean, minimum, maximum and deviation of price per bedroom band."""
    return R.price_by_bedroom_band(_listings(spark, data_dir))


# Chart series ------------------------------------------------------------------

def series_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar: the mean price with its deviation."""
    return SE.price_summary_series(_listings(spark, data_dir))


def series_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per price band of listing counts per city."""
    return SE.price_band_series(_listings(spark, data_dir))


def series_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean and maximum price per bedroom band."""
    return SE.bedroom_band_series(_listings(spark, data_dir))


def series_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest and priciest locations, each in ascending mean price."""
    return SE.location_extremes_series(_listings(spark, data_dir))
