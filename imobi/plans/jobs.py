"""The ten market jobs and the run that produces them all.

Each job answers one market question over the listings table.  Given a
:class:`~imobi.sources.sinks.TableWriter` it also publishes its tables: the
rows it selected, its result and a chart series of the result.  Without a
writer it only returns its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.plans import reports as R
from imobi.plans import series as SE
from imobi.sources.sinks import TableWriter

# Columns the ten jobs read from listings.
REPORT_COLUMNS = ["listing_id", "city", "district", "area_m2", "bedrooms", "bathrooms",
                  "year_built", "distance_km", "price"]


def _publish(writer: TableWriter | None, name: str, result: DataFrame,
             series: Callable[[DataFrame], DataFrame] | None = None,
             extra: dict[str, DataFrame] | None = None) -> DataFrame:
    if writer is None:
        return result
    for table, df in (extra or {}).items():
        writer.write(table, df)
    stored = writer.write(name, result)
    if series is not None:
        writer.write(f"{name}_series", series(stored))
    return stored


def large_expensive_by_city(listings: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Listings over 100 m2 and 1,000,000 per city, with the matching rows."""
    rows = R.large_expensive_listings(listings)
    result = R.large_expensive_by_city(listings)
    return _publish(writer, "job_large_expensive_by_city", result,
                    lambda d: SE.series_single(d, "listing_count", "city", "listing_count"),
                    {"large_expensive_listings": rows})


def price_summary(listings: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Mean asking price and its deviation, with a one-bar chart."""
    return _publish(writer, "job_price_summary", R.price_summary(listings),
                    lambda d: SE.series_single(d, "mean_price", F.lit("listings"),
                                               "mean_price", "stddev_price"))


def price_by_center_zone(listings: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Mean price and spread per city near and far from the center."""
    return _publish(writer, "job_price_by_center_zone", R.price_by_center_zone(listings),
                    lambda d: SE.series_by_segment(d, "zone", "city", "mean_price", "stddev_price"),
                    {"near_center_listings": R.near_center_listings(listings)})


def price_band_counts(listings: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Listings per city below, within and above the mid price range."""
    return _publish(writer, "job_price_band_counts", R.price_band_counts(listings),
                    lambda d: SE.series_by_segment(d, "price_band", "city", "listing_count"),
                    {"mid_price_listings": R.mid_price_listings(listings)})


def bedrooms_summary(listings: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Mean bedroom count and its deviation, with a one-bar chart."""
    return _publish(writer, "job_bedrooms_summary", R.bedrooms_summary(listings),
                    lambda d: SE.series_single(d, "mean_bedrooms", F.lit("listings"),
                                               "mean_bedrooms", "stddev_bedrooms"))


def recent_premium_by_location(listings: DataFrame,
                               writer: TableWriter | None = None) -> DataFrame:
    """Recent premium listings per location, with the rows priciest first."""
    return _publish(writer, "job_recent_premium_by_location",
                    R.recent_premium_by_location(listings),
                    lambda d: SE.series_single(d, "listing_count", "location", "listing_count"),
                    {"recent_premium_listings": R.recent_premium_listings(listings)})


def multi_bath_price_by_city(listings: DataFrame,
                             writer: TableWriter | None = None) -> DataFrame:
    """Mean price and spread per city of listings with three or more
    bathrooms, with the rows most bedrooms first."""
    return _publish(writer, "job_multi_bath_price_by_city", R.multi_bath_price_by_city(listings),
                    lambda d: SE.series_single(d, "mean_price", "city", "mean_price",
                                               "stddev_price"),
                    {"multi_bath_listings": R.multi_bath_listings(listings)})


def area_summary(listings: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Mean floor area and its deviation, with a one-bar chart."""
    return _publish(writer, "job_area_summary", R.area_summary(listings),
                    lambda d: SE.series_single(d, "mean_area", F.lit("listings"),
                                               "mean_area", "stddev_area"))


def location_price_extremes(listings: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """The five priciest and five cheapest locations, with the mean price of
    every location."""
    if writer is None:
        return R.location_price_extremes(listings)
    means = writer.write("price_by_location", R.price_by_location(listings))
    return _publish(writer, "job_location_price_extremes", R.extremes(means, S.EXTREMES_K),
                    SE.series_extremes)


def price_by_bedroom_band(listings: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Mean, minimum, maximum and deviation of price per bedroom band."""
    return _publish(writer, "job_price_by_bedroom_band", R.price_by_bedroom_band(listings),
                    lambda d: SE.series_by_measure(d, "bedroom_band",
                                                   ["min_price", "mean_price", "max_price"],
                                                   {"mean_price": "stddev_price"}))


# The ten jobs in their customary order, under their published names.
JOBS: list[tuple[str, Callable[[DataFrame, TableWriter | None], DataFrame]]] = [
    ("job_large_expensive_by_city", large_expensive_by_city),
    ("job_price_summary", price_summary),
    ("job_price_by_center_zone", price_by_center_zone),
    ("job_price_band_counts", price_band_counts),
    ("job_bedrooms_summary", bedrooms_summary),
    ("job_recent_premium_by_location", recent_premium_by_location),
    ("job_multi_bath_price_by_city", multi_bath_price_by_city),
    ("job_area_summary", area_summary),
    ("job_location_price_extremes", location_price_extremes),
    ("job_price_by_bedroom_band", price_by_bedroom_band),
]


def run_all(listings: DataFrame, writer: TableWriter, parallel_jobs: int = 4) -> DataFrame:
    """Runs the ten jobs on one read of ``listings``.

    The columns that reports use are read once and written as a narrow table
    of the run, from which all jobs start: the listings are scanned once, and
    every report sees the same rows even if new files land in the meantime.
    The jobs are independent, so up to ``parallel_jobs`` of them are submitted
    at once and share the executors.  Returns one row per job with the number
    of rows of its result, counted on the written tables.  A failing job raises
    and fails the run.
    """
    from concurrent.futures import ThreadPoolExecutor

    base = writer.write("report_listings", listings.select(*REPORT_COLUMNS))
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = [(name, pool.submit(job, base, writer)) for name, job in JOBS]
        stored = [(name, future.result()) for name, future in futures]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report"), "row_count") for name, df in stored]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
