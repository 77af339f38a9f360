"""Chart-ready series tables.

A chart is a set of bar traces.  Instead of drawing, a report's result is
reshaped, on Spark, into the long form ``(series, category, value, error)``:
one row per bar, with an optional error bar.  Any plotting tool can draw it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imobi.plans import reports as R

SERIES_COLUMNS = ["series", "category", "value", "error"]


def _str(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def _dbl(c: Column | str | None) -> Column:
    if c is None:
        return F.lit(None).cast("double")
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def series_single(df: DataFrame, name: str, category: Column | str, value: str,
                  error: str | None = None) -> DataFrame:
    """One series; ``category`` is a column, or a literal for a one-row
    summary."""
    return df.select(F.lit(name).alias("series"), _str(category).alias("category"),
                     _dbl(value).alias("value"), _dbl(error).alias("error"))


def series_by_segment(df: DataFrame, segment: str, category: str, value: str,
                      error: str | None = None) -> DataFrame:
    """One series per segment value; each holds only its own categories."""
    return df.select(_str(segment).alias("series"), _str(category).alias("category"),
                     _dbl(value).alias("value"), _dbl(error).alias("error"))


def series_by_measure(df: DataFrame, category: str, measures: Sequence[str],
                      errors: Mapping[str, str] | None = None) -> DataFrame:
    """One series per measure column; ``errors`` maps a measure to the column
    holding its error bar.  Built with one unpivot, no union of scans."""
    errors = dict(errors or {})
    pairs = ", ".join(
        f"'{m}', cast(`{m}` as double), "
        + (f"cast(`{errors[m]}` as double)" if m in errors else "cast(null as double)")
        for m in measures)
    return df.select(
        F.expr(f"stack({len(measures)}, {pairs}) as (series, value, error)"),
        _str(category).alias("category"),
    ).select(*SERIES_COLUMNS)


def series_extremes(extremes: DataFrame, category: str = "location",
                    value: str = "mean_price") -> DataFrame:
    """The cheapest and priciest series of a top/bottom-k table, each in
    ascending value."""
    return (extremes.select(F.col("series"), _str(category).alias("category"),
                            _dbl(value).alias("value"), _dbl(None).alias("error"))
            .orderBy("series", F.col("value").asc_nulls_first(), "category"))


# ---------------------------------------------------------------------------
# Series of the market reports


def price_summary_series(listings: DataFrame) -> DataFrame:
    """The overall mean price with its rounded deviation as error bar."""
    return series_single(R.price_summary(listings), "mean_price", F.lit("listings"),
                         "mean_price", "stddev_price")


def bedrooms_summary_series(listings: DataFrame) -> DataFrame:
    return series_single(R.bedrooms_summary(listings), "mean_bedrooms", F.lit("listings"),
                         "mean_bedrooms", "stddev_bedrooms")


def area_summary_series(listings: DataFrame) -> DataFrame:
    return series_single(R.area_summary(listings), "mean_area", F.lit("listings"),
                         "mean_area", "stddev_area")


def center_zone_series(listings: DataFrame) -> DataFrame:
    """Near and far series of mean price per city with deviation bars."""
    return series_by_segment(R.price_by_center_zone(listings), "zone", "city",
                             "mean_price", "stddev_price")


def price_band_series(listings: DataFrame) -> DataFrame:
    """One series per price band of listing counts per city."""
    return series_by_segment(R.price_band_counts(listings), "price_band", "city",
                             "listing_count")


def bedroom_band_series(listings: DataFrame) -> DataFrame:
    """Minimum, mean and maximum price per bedroom band; the deviation is the
    error bar of the mean."""
    stats = R.price_by_bedroom_band(listings)
    return series_by_measure(stats, "bedroom_band", ["min_price", "mean_price", "max_price"],
                             {"mean_price": "stddev_price"})


def large_expensive_series(listings: DataFrame) -> DataFrame:
    return series_single(R.large_expensive_by_city(listings), "listing_count", "city",
                         "listing_count")


def recent_premium_series(listings: DataFrame) -> DataFrame:
    return series_single(R.recent_premium_by_location(listings), "listing_count", "location",
                         "listing_count")


def multi_bath_price_series(listings: DataFrame) -> DataFrame:
    return series_single(R.multi_bath_price_by_city(listings), "mean_price", "city",
                         "mean_price", "stddev_price")


def location_extremes_series(listings: DataFrame) -> DataFrame:
    return series_extremes(R.location_price_extremes(listings))
