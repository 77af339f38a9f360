"""Market reports over a listings DataFrame.

Every function takes the listings table (any DataFrame with the listing
columns) plus its thresholds and returns a DataFrame; nothing is collected or
printed.  Conventions shared by all reports:

* every row counts, repeated rows again; nulls in a tested column fail the
  test;
* city and district are compared as stored, so spelling variants are
  separate groups, and the null city is a group of its own;
* statistics use non-null prices; deviations are sample deviations (n-1);
* rounding is half-even to 2 decimals, and only where a report says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.functions.expressions import (
    bedroom_band,
    center_zone,
    location_label,
    price_band,
    round_half_even,
    utc_month_label,
    utc_year,
)
from imobi.operators.joins import join_small_side
from imobi.operators import aggregates as A
from imobi.operators import ordering as O
from imobi.operators.dedupe import duplicate_rows, latest_per_key
from imobi.operators.filters import filter_all, filter_between, filter_compare
from imobi.operators.quality import null_profile, rule_violations

# ---------------------------------------------------------------------------
# Row selections


def large_expensive_listings(listings: DataFrame, area_over: float = S.LARGE_AREA_OVER,
                             price_over: float = S.EXPENSIVE_PRICE_OVER) -> DataFrame:
    """Listings larger than ``area_over`` m2 and priced over ``price_over``."""
    return (filter_all(listings, [F.col("area_m2") > area_over, F.col("price") > price_over])
            .select("listing_id", "city", "district", "price"))


def near_center_listings(listings: DataFrame, km: float = S.CENTER_KM) -> DataFrame:
    """Listings strictly less than ``km`` from the city center."""
    return (filter_compare(listings, "distance_km", "<", km)
            .select("listing_id", "city", "district", "area_m2", "price"))


def mid_price_listings(listings: DataFrame, low: float = S.MID_PRICE_LOW,
                       high: float = S.MID_PRICE_HIGH) -> DataFrame:
    """Listings priced from ``low`` to ``high``, both inclusive."""
    return (filter_between(listings, "price", low, high)
            .select("listing_id", "city", "district", "bedrooms", "price"))


def recent_premium_listings(listings: DataFrame, price_over: float = S.PREMIUM_PRICE_OVER,
                            built_after: int = S.BUILT_AFTER) -> DataFrame:
    """Listings priced over ``price_over`` and built after ``built_after``,
    priciest first."""
    rows = (filter_all(listings, [F.col("price") > price_over, F.col("year_built") > built_after])
            .select("listing_id", "city", "district", "year_built", "price"))
    return O.sort_rows(rows, "price", descending=True, tiebreak=["listing_id"])


def multi_bath_listings(listings: DataFrame, min_bathrooms: int = S.MIN_BATHROOMS) -> DataFrame:
    """Listings with at least ``min_bathrooms`` bathrooms, most bedrooms first
    (unknown bedroom counts last)."""
    rows = (filter_compare(listings, "bathrooms", ">=", min_bathrooms)
            .select("listing_id", "city", "district", "bedrooms", "bathrooms", "price"))
    return O.sort_rows(rows, "bedrooms", descending=True, tiebreak=["listing_id"])


def listings_by_price(listings: DataFrame) -> DataFrame:
    """Every listing row, priciest first, unpriced rows last."""
    return O.sort_rows(listings.select("listing_id", "city", "district", "price"),
                       "price", descending=True, tiebreak=["listing_id"])


def top_priced_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` priciest listing rows (ties by listing_id)."""
    return O.top_k(listings.select("listing_id", "city", "district", "price"),
                   "price", k, tiebreak=["listing_id"])


def cheapest_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cheapest listing rows; rows without a price come first."""
    return O.bottom_k(listings.select("listing_id", "city", "district", "price"),
                      "price", k, tiebreak=["listing_id"])


def listings_preview(listings: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by listing_id then listed_at, all columns."""
    return O.preview_rows(listings.select(*S.LISTING_COLUMNS), ["listing_id", "listed_at"], n)


def top_listings_per_city(listings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` priciest rows of every city, ranked 1..k."""
    ranked = O.top_k_per_group(
        listings.select("city", "listing_id", "price"), ["city"],
        [F.col("price").desc_nulls_last(), F.col("listing_id").asc()], k)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "listing_id", "price")


# ---------------------------------------------------------------------------
# Labels


def listing_zone_labels(listings: DataFrame, km: float = S.CENTER_KM) -> DataFrame:
    """Each listing labelled 'near' (< km) or 'far' (> km); others dropped."""
    return (listings.select("listing_id", "city", "district", "distance_km", "price",
                            center_zone("distance_km", km).alias("zone"))
            .where(F.col("zone").isNotNull()))


def listing_price_bands(listings: DataFrame, low: float = S.MID_PRICE_LOW,
                        high: float = S.MID_PRICE_HIGH) -> DataFrame:
    """Each priced listing labelled below, within or above ``[low, high]``."""
    return (listings.where(F.col("price").isNotNull())
            .select("listing_id", "city", "price", price_band("price", low, high).alias("price_band")))


def listing_bedroom_bands(listings: DataFrame) -> DataFrame:
    """Every listing with its bedroom band."""
    return listings.select("listing_id", "bedrooms", "price",
                           bedroom_band("bedrooms").alias("bedroom_band"))


def listing_locations(listings: DataFrame) -> DataFrame:
    """Every listing with its 'city, district' location label."""
    return listings.select("listing_id", "city", "district", location_label().alias("location"))


# ---------------------------------------------------------------------------
# Per-city and per-location statistics


def listing_count_by_city(listings: DataFrame) -> DataFrame:
    """Listings per city; the null city shows 0."""
    return A.group_count(listings, "city", "listing_count")


def mean_price_by_city(listings: DataFrame) -> DataFrame:
    """Rounded mean price per city."""
    return A.group_mean(listings, "city", "price", "mean_price", scale=2)


def price_stats_by_city(listings: DataFrame) -> DataFrame:
    """Unrounded mean price and sample deviation per city."""
    return A.group_mean_stddev(listings, "city", "price", "mean_price", "stddev_price")


def price_range_by_city(listings: DataFrame) -> DataFrame:
    """Lowest and highest price per city, rounded."""
    return A.group_min_max(listings, "city", "price", "min_price", "max_price", scale=2)


def price_by_location(listings: DataFrame) -> DataFrame:
    """Rounded mean price per 'city, district' location."""
    return A.group_mean(listings.withColumn("location", location_label()),
                        "location", "price", "mean_price", scale=2)


def price_by_district(listings: DataFrame) -> DataFrame:
    """Unrounded mean price per district name, merged across cities,
    priciest first."""
    means = A.group_mean(listings, "district", "price", "mean_price")
    return means.orderBy(F.col("mean_price").desc_nulls_last(), F.col("district").asc_nulls_first())


def city_price_profile(listings: DataFrame, area_over: float = S.LARGE_AREA_OVER,
                       price_over: float = S.EXPENSIVE_PRICE_OVER) -> DataFrame:
    """Per city: rows, price mean, deviation and range, and the number of
    large expensive listings, all in one aggregate."""
    large = (F.col("area_m2") > area_over) & (F.col("price") > price_over)
    return listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.when(large, F.lit(1))).alias("large_expensive"),
    )


def price_per_m2_by_city(listings: DataFrame) -> DataFrame:
    """Mean of price per square metre per city, over rows with a price and a
    positive area."""
    rows = listings.where(F.col("price").isNotNull() & (F.col("area_m2") > 0))
    return rows.groupBy("city").agg(
        round_half_even(F.avg(F.col("price") / F.col("area_m2")), 2).alias("mean_price_m2"),
        F.count(F.lit(1)).alias("priced_listings"),
    )


def monthly_price_by_city(listings: DataFrame) -> DataFrame:
    """Rows and rounded mean price per city and UTC month of listed_at."""
    return (listings.withColumn("month", utc_month_label("listed_at"))
            .groupBy("city", "month")
            .agg(F.count(F.lit(1)).alias("listings"),
                 round_half_even(F.avg("price"), 2).alias("mean_price")))


def monthly_price_per_m2_by_city(listings: DataFrame) -> DataFrame:
    """Per city and UTC month of listed_at: rows with a price and a positive
    area, and their rounded mean price per square metre."""
    rows = listings.where(F.col("price").isNotNull() & (F.col("area_m2") > 0))
    return (rows.withColumn("month", utc_month_label("listed_at"))
            .groupBy("city", "month")
            .agg(F.count(F.lit(1)).alias("priced_listings"),
                 round_half_even(F.avg(F.col("price") / F.col("area_m2")), 2)
                 .alias("mean_price_m2")))


def priciest_district_per_city(listings: DataFrame) -> DataFrame:
    """Per city, the district with the highest rounded mean price and the
    number of priced districts.

    Listings are first reduced to one row per (city, district); the ranking
    window then runs over those few rows per city.
    """
    groups = (A.group_mean(listings, ["city", "district"], "price", "mean_price", scale=2)
              .where(F.col("mean_price").isNotNull()))
    w = Window.partitionBy("city").orderBy(F.col("mean_price").desc(),
                                          F.col("district").asc_nulls_last())
    return (groups.withColumn("_rank", F.row_number().over(w))
            .withColumn("districts", F.count(F.lit(1)).over(Window.partitionBy("city")))
            .where(F.col("_rank") == 1)
            .select("city", "district", "mean_price", "districts"))


def district_price_rank_by_city(listings: DataFrame) -> DataFrame:
    """Every priced district of every city with its priced rows, its rounded
    mean price and its rank in the city, 1 for the priciest; districts with
    the same rounded mean share a rank (dense ranking).

    The ranking window runs over one row per (city, district) after the
    aggregation, so a city holding many listings adds no rows to it.
    """
    groups = (listings.where(F.col("price").isNotNull())
              .groupBy("city", "district")
              .agg(F.count(F.lit(1)).alias("listings"),
                   round_half_even(F.avg("price"), 2).alias("mean_price")))
    w = Window.partitionBy("city").orderBy(F.col("mean_price").desc())
    return groups.select("city", "district", "listings", "mean_price",
                         F.dense_rank().over(w).cast("int").alias("price_rank"))


def underpriced_listings(listings: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Listing rows priced under ``ratio`` times the mean price of their city
    and bedroom band: bargains, or prices typed with a digit missing.

    The means form one row per (city, band).  They are joined back to the
    rows (null city matching null city) through a broadcast only after a
    bounded count proves them few, else through a shuffle join, so no
    window ever gathers a whole city into one task.  Returns the row, its
    group mean and its price as a share of that mean (4 decimals).
    """
    priced = listings.where(F.col("price").isNotNull()).select(
        "listing_id", "city", "district", bedroom_band().alias("bedroom_band"), "price")
    means = (priced.groupBy("city", "bedroom_band").agg(F.avg("price").alias("_mean"))
             .select(F.col("city").alias("_city"), F.col("bedroom_band").alias("_band"), "_mean"))
    same_group = (F.col("city").eqNullSafe(F.col("_city"))
                  & (F.col("bedroom_band") == F.col("_band")))
    return (join_small_side(priced, means, same_group)
            .where(F.col("price") < F.lit(ratio) * F.col("_mean"))
            .select("listing_id", "city", "district", "bedroom_band", "price",
                    round_half_even("_mean", 2).alias("group_mean_price"),
                    round_half_even(F.col("price") / F.col("_mean"), 4).alias("price_ratio")))


def price_band_share_by_city(listings: DataFrame, low: float = S.MID_PRICE_LOW,
                             high: float = S.MID_PRICE_HIGH) -> DataFrame:
    """Per city, the share of priced listings in each price band."""
    band = price_band("price", low, high)
    n = F.count(F.lit(1))

    def share(label: str):
        return F.sum((band == label).cast("long")) / n

    return (listings.where(F.col("price").isNotNull())
            .groupBy("city")
            .agg(n.alias("priced_listings"),
                 share(S.BELOW).alias("below_share"),
                 share(S.WITHIN).alias("within_share"),
                 share(S.ABOVE).alias("above_share")))


def near_far_price_gap_by_city(listings: DataFrame, km: float = S.CENTER_KM) -> DataFrame:
    """Per city with a near or far listing: mean price near and far from the
    center and their difference."""
    zone = center_zone("distance_km", km)
    rows = listings.select("city", "price", zone.alias("zone")).where(F.col("zone").isNotNull())
    agg = rows.groupBy("city").agg(
        F.avg(F.when(F.col("zone") == S.NEAR, F.col("price"))).alias("near_mean"),
        F.avg(F.when(F.col("zone") == S.FAR, F.col("price"))).alias("far_mean"),
    )
    return agg.withColumn("price_gap", F.col("near_mean") - F.col("far_mean"))


def zone_band_counts(listings: DataFrame, km: float = S.CENTER_KM,
                     low: float = S.MID_PRICE_LOW, high: float = S.MID_PRICE_HIGH) -> DataFrame:
    """Rows per city, center zone and price band."""
    rows = listings.select("city", center_zone("distance_km", km).alias("zone"),
                           price_band("price", low, high).alias("price_band"))
    return (rows.where(F.col("zone").isNotNull() & F.col("price_band").isNotNull())
            .groupBy("city", "zone", "price_band")
            .agg(F.count(F.lit(1)).alias("listing_count")))


def bedroom_band_price_by_city(listings: DataFrame) -> DataFrame:
    """Rounded mean, minimum, maximum and deviation of price per city and
    bedroom band."""
    return A.group_stats(listings.withColumn("bedroom_band", bedroom_band()),
                         ["city", "bedroom_band"], "price", scale=2)


def mean_absolute_deviation_by_bedroom_band(listings: DataFrame) -> DataFrame:
    """Per bedroom band, the mean price and the mean absolute deviation of
    prices from it, both rounded."""
    banded = listings.select(bedroom_band().alias("bedroom_band"), "price")
    # Three bands at most, so the means are safe to broadcast.
    return A.group_mean_abs_deviation(banded, "bedroom_band", "price", scale=2, few_groups=True)


def approx_median_price_by_city(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per city and the exact number of prices."""
    q = A.approx_percentiles(listings, "city", "price", [0.5], ["median_price"], accuracy)
    return q.select("city", "median_price", F.col("_n").alias("priced_listings"))


def approx_price_quartiles_by_bedroom_band(listings: DataFrame,
                                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of price per bedroom band."""
    q = A.approx_percentiles(listings.withColumn("bedroom_band", bedroom_band()),
                             "bedroom_band", "price", [0.25, 0.5, 0.75, 0.9],
                             ["p25", "p50", "p75", "p90"], accuracy)
    return q.drop("_n")


def approx_distinct_districts_by_city(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct district names per city."""
    return A.approx_distinct(listings, "city", "district", "districts", rsd)


def approx_distinct_listings_by_source(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed: exact rows and estimated distinct listing ids, at most the rows."""
    return listings.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.least(F.approx_count_distinct("listing_id", rsd), F.count(F.lit(1))).alias("distinct_listings"),
    )


# ---------------------------------------------------------------------------
# Row identity and quality


def latest_listing_rows(listings: DataFrame) -> DataFrame:
    """One row per listing_id: its latest version (greatest listed_at, ties to
    the higher price, a null price lowest)."""
    return latest_per_key(listings, "listing_id", ["listed_at", "price"], ["city", "district"])


def duplicate_listing_rows(listings: DataFrame) -> DataFrame:
    """Listing rows repeated with identical values in every column."""
    return duplicate_rows(listings.select(*S.LISTING_COLUMNS), ["listing_id", "listed_at"],
                          hashed=["description"])


def listing_null_profile(listings: DataFrame) -> DataFrame:
    """Null count per listings column with the table's row count."""
    return null_profile(listings, S.LISTING_COLUMNS)


def listing_value_checks(listings: DataFrame) -> DataFrame:
    """One row per listing row and plausibility rule it breaks."""
    c = F.col
    rules = [
        ("area_not_positive", c("area_m2") <= 0),
        ("price_not_positive", c("price") <= 0),
        ("negative_rooms", (c("bedrooms") < 0) | (c("bathrooms") < 0)),
        ("negative_distance", c("distance_km") < 0),
        ("built_after_listing", c("year_built") > utc_year("listed_at")),
    ]
    return rule_violations(listings, rules, ["listing_id", "listed_at"])


# ---------------------------------------------------------------------------
# The ten market reports


def large_expensive_by_city(listings: DataFrame, area_over: float = S.LARGE_AREA_OVER,
                            price_over: float = S.EXPENSIVE_PRICE_OVER) -> DataFrame:
    """Large expensive listings per city; the null city shows 0."""
    return A.group_count(large_expensive_listings(listings, area_over, price_over),
                         "city", "listing_count")


def price_summary(listings: DataFrame) -> DataFrame:
    """Mean price, unrounded, and its sample deviation, rounded."""
    return A.global_mean_stddev(listings, "price", "mean_price", "stddev_price")


def bedrooms_summary(listings: DataFrame) -> DataFrame:
    """Mean bedroom count, unrounded, and its sample deviation, rounded."""
    return A.global_mean_stddev(listings.withColumn("bedrooms", F.col("bedrooms").cast("double")),
                                "bedrooms", "mean_bedrooms", "stddev_bedrooms")


def area_summary(listings: DataFrame) -> DataFrame:
    """Mean floor area, unrounded, and its sample deviation, rounded."""
    return A.global_mean_stddev(listings, "area_m2", "mean_area", "stddev_area")


def price_by_center_zone(listings: DataFrame, km: float = S.CENTER_KM) -> DataFrame:
    """Mean price and deviation per zone and city, labelled in one pass."""
    rows = listings.select(center_zone("distance_km", km).alias("zone"), "city", "price")
    return A.group_mean_stddev(rows.where(F.col("zone").isNotNull()), ["zone", "city"],
                               "price", "mean_price", "stddev_price")


def price_band_counts(listings: DataFrame, low: float = S.MID_PRICE_LOW,
                      high: float = S.MID_PRICE_HIGH) -> DataFrame:
    """Listings per price band and city; the null city shows 0."""
    rows = listings.select(price_band("price", low, high).alias("price_band"), "city")
    return (rows.where(F.col("price_band").isNotNull())
            .groupBy("price_band", "city").agg(F.count("city").alias("listing_count")))


def recent_premium_by_location(listings: DataFrame, price_over: float = S.PREMIUM_PRICE_OVER,
                               built_after: int = S.BUILT_AFTER) -> DataFrame:
    """Recent premium listings per 'city, district' location."""
    rows = filter_all(listings, [F.col("price") > price_over, F.col("year_built") > built_after])
    return (rows.select(location_label().alias("location"))
            .groupBy("location").agg(F.count(F.lit(1)).alias("listing_count")))


def multi_bath_price_by_city(listings: DataFrame,
                             min_bathrooms: int = S.MIN_BATHROOMS) -> DataFrame:
    """Mean price and deviation per city of listings with enough bathrooms.

    Aggregates the filtered rows directly, never a sorted copy of them.
    """
    rows = filter_compare(listings, "bathrooms", ">=", min_bathrooms)
    return A.group_mean_stddev(rows, "city", "price", "mean_price", "stddev_price")


def extremes(means: DataFrame, k: int = S.EXTREMES_K, key: str = "location",
             value: str = "mean_price") -> DataFrame:
    """Series 'priciest' (the ``k`` largest values, nulls last) and
    'cheapest' (the ``k`` smallest, nulls first) of a per-group table, ties
    to the smaller key.  Each is a top-k over the already aggregated rows."""
    priciest = (means.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc())
                .limit(k).select(F.lit("priciest").alias("series"), key, value))
    cheapest = (means.orderBy(F.col(value).asc_nulls_first(), F.col(key).asc())
                .limit(k).select(F.lit("cheapest").alias("series"), key, value))
    return cheapest.unionByName(priciest)


def location_price_extremes(listings: DataFrame, k: int = S.EXTREMES_K) -> DataFrame:
    """The ``k`` priciest and ``k`` cheapest locations by rounded mean price.

    Ties go to the smaller location text; a location without prices ranks
    cheapest.
    """
    return extremes(price_by_location(listings), k)


def price_by_bedroom_band(listings: DataFrame) -> DataFrame:
    """Rounded mean, minimum, maximum and deviation of price per bedroom band.

    The band is derived and aggregated directly; sorting happens only on the
    three result rows.
    """
    stats = A.group_stats(listings.select(bedroom_band().alias("bedroom_band"), "price"),
                          "bedroom_band", "price", scale=2)
    return stats.orderBy("bedroom_band")


# ---------------------------------------------------------------------------
# Data quality by place and feed


def city_spelling_variants(listings: DataFrame) -> DataFrame:
    """Cities whose name is spelled in more than one way.

    Spellings are grouped ignoring case, accents, Unicode form and outer
    spaces (the ICU collation ``UNICODE_CI_AI`` on the trimmed name).  Per
    group: the most common spelling (ties to the smaller text), the number of
    distinct spellings and of listings.  Only groups with two or more
    spellings are returned.  Rows are first reduced to one per spelling, so
    the second step only sees the few spellings of each city.
    """
    key = F.collate(F.trim(F.col("city")), "UNICODE_CI_AI")
    spellings = (listings.where(F.col("city").isNotNull())
                 .groupBy("city").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("_key", key))
    w = Window.partitionBy("_key").orderBy(F.col("n").desc(), F.col("city").asc())
    per_key = Window.partitionBy("_key")
    return (spellings
            .withColumn("_rank", F.row_number().over(w))
            .withColumn("variants", F.count(F.lit(1)).over(per_key))
            .withColumn("listings", F.sum("n").over(per_key))
            .where((F.col("_rank") == 1) & (F.col("variants") > 1))
            .select(F.col("city").alias("common_spelling"), "variants", "listings"))


def property_type_price_by_city(listings: DataFrame) -> DataFrame:
    """Per city and property type: rows, rounded mean price and rounded mean
    price per square metre (over rows with a positive area)."""
    per_m2 = F.when(F.col("area_m2") > 0, F.col("price") / F.col("area_m2"))
    return listings.groupBy("city", "property_type").agg(
        F.count(F.lit(1)).alias("listings"),
        round_half_even(F.avg("price"), 2).alias("mean_price"),
        round_half_even(F.avg(per_m2), 2).alias("mean_price_m2"),
    )


def feed_quality_by_source(listings: DataFrame) -> DataFrame:
    """Per feed: rows, rows that exactly repeat an earlier row, rows without
    a price, and rows breaking a plausibility rule.

    Exact repeats are found by grouping on every column (the description by
    its digest) within the source; the per-source totals are then sums over
    those groups.
    """
    c = F.col
    implausible = ((c("area_m2") <= 0) | (c("price") <= 0) | (c("bedrooms") < 0)
                   | (c("bathrooms") < 0) | (c("distance_km") < 0)
                   | (c("year_built") > utc_year("listed_at")))
    cols = [c(x) for x in S.LISTING_COLUMNS if x != "description"]
    groups = listings.groupBy(*cols, F.sha2(c("description"), 256).alias("_sha")).agg(
        F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("source").agg(
        F.sum("_n").alias("rows"),
        F.sum(c("_n") - 1).alias("repeated_rows"),
        F.sum(F.when(c("price").isNull(), c("_n")).otherwise(0)).alias("unpriced_rows"),
        F.sum(F.when(F.coalesce(implausible, F.lit(False)), c("_n")).otherwise(0))
        .alias("implausible_rows"),
    )
