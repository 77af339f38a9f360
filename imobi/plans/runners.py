"""Reports and jobs run over the tables stored in a data folder.

Every function here takes a session and the folder holding the listing
tables (``listings.parquet``, ``listing_events.parquet``,
``listing_files.parquet``) and returns the result as a DataFrame.  Jobs that
publish tables write them into a fresh run folder below the session's
checkpoint folder and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imobi.operators import changes as C
from imobi.operators import history as H
from imobi.operators import medians as M
from imobi.operators import places as PL
from imobi.operators.comparables import comparable_listings as find_comparables
from imobi.operators.price_index import price_index
from imobi.plans import exports as EX
from imobi.plans import jobs as J
from imobi.plans import reports as R
from imobi.plans import series as SE
from imobi.session import new_run_dir
from imobi.sources import export_files as X
from imobi.sources.sinks import TableWriter
from imobi.sources.tables import read_listing_events, read_listing_files, read_listings


def _writer(spark: SparkSession, label: str) -> TableWriter:
    return TableWriter(spark, new_run_dir(spark, label))


# Row selections and labels -------------------------------------------------

def large_expensive_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings larger than ``area_over`` m2 and priced over ``price_over``."""
    return R.large_expensive_listings(read_listings(spark, data_dir))


def near_center_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings strictly less than ``km`` from the city center."""
    return R.near_center_listings(read_listings(spark, data_dir))


def mid_price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced from ``low`` to ``high``, both inclusive."""
    return R.mid_price_listings(read_listings(spark, data_dir))


def recent_premium_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced over ``price_over`` and built after ``built_after``, priciest
    first."""
    return R.recent_premium_listings(read_listings(spark, data_dir))


def multi_bath_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with at least ``min_bathrooms`` bathrooms, most bedrooms first (unknown
    bedroom counts last)."""
    return R.multi_bath_listings(read_listings(spark, data_dir))


def listings_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row, priciest first, unpriced rows last."""
    return R.listings_by_price(read_listings(spark, data_dir))


def top_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` priciest listing rows (ties by listing_id)."""
    return R.top_priced_listings(read_listings(spark, data_dir))


def cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` cheapest listing rows; rows without a price come first."""
    return R.cheapest_listings(read_listings(spark, data_dir))


def listings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``n`` rows by listing_id then listed_at, all columns."""
    return R.listings_preview(read_listings(spark, data_dir))


def top_listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` priciest rows of every city, ranked 1..k."""
    return R.top_listings_per_city(read_listings(spark, data_dir))


def listing_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing labelled 'near' (< km) or 'far' (> km); others dropped."""
    return R.listing_zone_labels(read_listings(spark, data_dir))


def listing_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced listing labelled below, within or above ``[low, high]``."""
    return R.listing_price_bands(read_listings(spark, data_dir))


def listing_bedroom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its bedroom band."""
    return R.listing_bedroom_bands(read_listings(spark, data_dir))


def listing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its 'city, district' location label."""
    return R.listing_locations(read_listings(spark, data_dir))


# Statistics ----------------------------------------------------------------

def listing_count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per city; the null city shows 0."""
    return R.listing_count_by_city(read_listings(spark, data_dir))


def mean_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean price per city."""
    return R.mean_price_by_city(read_listings(spark, data_dir))


def price_stats_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean price and sample deviation per city."""
    return R.price_stats_by_city(read_listings(spark, data_dir))


def price_range_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest price per city, rounded."""
    return R.price_range_by_city(read_listings(spark, data_dir))


def price_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean price per 'city, district' location."""
    return R.price_by_location(read_listings(spark, data_dir))


def price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean price per district name, merged across cities, priciest first."""
    return R.price_by_district(read_listings(spark, data_dir))


def city_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: rows, price mean, deviation and range, and the number of large
    expensive listings, all in one aggregate."""
    return R.city_price_profile(read_listings(spark, data_dir))


def price_per_m2_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of price per square metre per city, over rows with a price and a positive
    area."""
    return R.price_per_m2_by_city(read_listings(spark, data_dir))


def monthly_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rounded mean price per city and UTC month of listed_at."""
    return R.monthly_price_by_city(read_listings(spark, data_dir))


def monthly_price_per_m2_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC month: priced rows with an area and their rounded mean
    price per square metre."""
    return R.monthly_price_per_m2_by_city(read_listings(spark, data_dir))


def district_price_rank_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priced district per city with its rounded mean price and dense price rank."""
    return R.district_price_rank_by_city(read_listings(spark, data_dir))


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows priced under half the mean of their city and bedroom band."""
    return R.underpriced_listings(read_listings(spark, data_dir))


def priciest_district_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the district with the highest rounded mean price and the number of
    priced districts."""
    return R.priciest_district_per_city(read_listings(spark, data_dir))


def price_band_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the share of priced listings in each price band."""
    return R.price_band_share_by_city(read_listings(spark, data_dir))


def near_far_price_gap_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city with a near or far listing: mean price near and far from the center and
    their difference."""
    return R.near_far_price_gap_by_city(read_listings(spark, data_dir))


def zone_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per city, center zone and price band."""
    return R.zone_band_counts(read_listings(spark, data_dir))


def bedroom_band_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean, minimum, maximum and deviation of price per city and bedroom band."""
    return R.bedroom_band_price_by_city(read_listings(spark, data_dir))


def mean_absolute_deviation_by_bedroom_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bedroom band, the mean price and the mean absolute deviation of prices from
    it, both rounded."""
    return R.mean_absolute_deviation_by_bedroom_band(read_listings(spark, data_dir))


def approx_median_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per city and the exact number of prices."""
    return R.approx_median_price_by_city(read_listings(spark, data_dir))


def approx_price_quartiles_by_bedroom_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of price per bedroom band."""
    return R.approx_price_quartiles_by_bedroom_band(read_listings(spark, data_dir))


def approx_distinct_districts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct district names per city."""
    return R.approx_distinct_districts_by_city(read_listings(spark, data_dir))


def approx_distinct_listings_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: exact rows and estimated distinct listing ids."""
    return R.approx_distinct_listings_by_source(read_listings(spark, data_dir))


# Row identity and quality --------------------------------------------------

def latest_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the de-duplicated listings as a table and returns it."""
    latest = R.latest_listing_rows(read_listings(spark, data_dir))
    return _writer(spark, "latest_listing_rows").write("latest_listing_rows", latest,
                                                       key="listing_id")


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows repeated with identical values in every column."""
    return R.duplicate_listing_rows(read_listings(spark, data_dir))


def listing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per listings column with the table's row count."""
    return R.listing_null_profile(read_listings(spark, data_dir))


def listing_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the flagged rows to a quarantine table and returns them."""
    flagged = R.listing_value_checks(read_listings(spark, data_dir))
    return _writer(spark, "listing_value_checks").write("quarantine", flagged)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose name is spelled in more than one way."""
    return R.city_spelling_variants(read_listings(spark, data_dir))


def property_type_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and property type: rows, rounded mean price and rounded mean price per
    square metre (over rows with a positive area)."""
    return R.property_type_price_by_city(read_listings(spark, data_dir))


def feed_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, rows that exactly repeat an earlier row, rows without a price,
    and rows breaking a plausibility rule."""
    return R.feed_quality_by_source(read_listings(spark, data_dir))


# Chart series --------------------------------------------------------------

def price_summary_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall mean price with its rounded deviation as error bar."""
    return SE.price_summary_series(read_listings(spark, data_dir))


def center_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near and far series of mean price per city with deviation bars."""
    return SE.center_zone_series(read_listings(spark, data_dir))


def price_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per price band of listing counts per city."""
    return SE.price_band_series(read_listings(spark, data_dir))


def bedroom_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean and maximum price per bedroom band; the deviation is the error bar
    of the mean."""
    return SE.bedroom_band_series(read_listings(spark, data_dir))


# The ten jobs, each publishing its tables -----------------------------------

def _job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = dict(J.JOBS)[name]
    return job(read_listings(spark, data_dir), _writer(spark, name))


def large_expensive_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings over 100 m2 and 1,000,000 per city, with the matching rows. Publishes
    its tables."""
    return _job(spark, data_dir, "job_large_expensive_by_city")


def price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean asking price and its deviation, with a one-bar chart. Publishes its tables."""
    return _job(spark, data_dir, "job_price_summary")


def price_by_center_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and spread per city near and far from the center. Publishes its
    tables."""
    return _job(spark, data_dir, "job_price_by_center_zone")


def price_band_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per city below, within and above the mid price range. Publishes its
    tables."""
    return _job(spark, data_dir, "job_price_band_counts")


def bedrooms_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bedroom count and its deviation, with a one-bar chart. Publishes its tables."""
    return _job(spark, data_dir, "job_bedrooms_summary")


def recent_premium_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent premium listings per location, with the rows priciest first. Publishes its
    tables."""
    return _job(spark, data_dir, "job_recent_premium_by_location")


def multi_bath_price_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and spread per city of listings with three or more bathrooms, with the
    rows most bedrooms first. Publishes its tables."""
    return _job(spark, data_dir, "job_multi_bath_price_by_city")


def area_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean floor area and its deviation, with a one-bar chart. Publishes its tables."""
    return _job(spark, data_dir, "job_area_summary")


def location_price_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five priciest and five cheapest locations, with the mean price of every
    location. Publishes its tables."""
    return _job(spark, data_dir, "job_location_price_extremes")


def price_by_bedroom_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum, maximum and deviation of price per bedroom band. Publishes its
    tables."""
    return _job(spark, data_dir, "job_price_by_bedroom_band")


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten jobs over one snapshot of the listings; one row count per job."""
    return J.run_all(read_listings(spark, data_dir), _writer(spark, "run_all_reports"))


# Places and properties ------------------------------------------------------

def listings_with_standard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the listings with one spelling per city and district, and returns the names."""
    listings = PL.with_standard_places(read_listings(spark, data_dir))
    stored = _writer(spark, "standard_places").write("listings", listings)
    return stored.select("listing_id", "listed_at", "city", "district")


def same_property_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings under different identifiers that offer the same property."""
    return PL.same_properties(read_listings(spark, data_dir))


def missing_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated asking prices of listings without one, from comparable ones in the city."""
    return PL.missing_prices(read_listings(spark, data_dir))


# Change feed ----------------------------------------------------------------

def current_listings_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the current state keyed by listing_id and returns it."""
    state = C.current_state(read_listing_events(spark, data_dir))
    return _writer(spark, "current_listings").write("listing_state", state, key="listing_id")


def listings_upsert_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed into the listings and stores the merged state."""
    from imobi.plans.state import upsert_into

    listings = read_listings(spark, data_dir)
    events = read_listing_events(spark, data_dir)
    return upsert_into(spark, new_run_dir(spark, "listings_upsert"), listings, events)


def active_listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city of the listings' latest listed attributes: listings active and delisted
    now, and the mean current price of the active ones."""
    return C.active_by_city(read_listing_events(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed spells on the market: one row per delisting that follows a listing with
    no other delisting in between."""
    return C.market_spells(read_listing_events(spark, data_dir))


def time_on_market_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed spells on the market per city, with mean and longest days."""
    return C.market_time_by_city(read_listing_events(spark, data_dir))


def relisted_listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: listings returning to the market after a delisting, and their days off it."""
    return C.relisted_by_city(read_listing_events(spark, data_dir))


def price_drop_before_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: how often listings leave the market below their opening price, and by
    how much on average."""
    return H.price_drops_before_delisting(read_listing_events(spark, data_dir))


def month_end_stock_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on the market at each month's end and their mean asking price, per city."""
    return H.month_end_stock(read_listing_events(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every past state of each listing with its period of validity and returns it."""
    periods = H.listing_periods(read_listing_events(spark, data_dir))
    return _writer(spark, "listing_history").write("listing_history", periods, key="listing_id")


def price_before_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published price beside the price that the feed last gave before then."""
    return H.prices_before_publication(read_listings(spark, data_dir), read_listing_events(spark, data_dir))


def share_still_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: the share of listings still on the market after a number of days."""
    return H.share_still_listed(read_listing_events(spark, data_dir))


def exact_median_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price per city, and the median distance of its prices from it."""
    return M.medians_and_deviations(read_listings(spark, data_dir), "city", "price").toDF("city", "median_price", "median_deviation")


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar priced listings in the city of every listing."""
    return find_comparables(read_listings(spark, data_dir))


def price_index_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level per city and month, from repeated prices of the same listings."""
    return price_index(read_listings(spark, data_dir), read_listing_events(spark, data_dir))


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing with at least one price change: the number of distinct price_changed
    events, the first and the latest price of its price events in (event_time,
    event_id) order, and the change between them in percent (null when the first
    price is 0)."""
    return C.price_changes(read_listing_events(spark, data_dir))


def weekly_new_listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC week: distinct listed events and their rounded mean price."""
    return C.weekly_new_listings(read_listing_events(spark, data_dir))


def late_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind: distinct events, those delivered more than ``late_after_hours`` after
    they happened, and the largest delay in hours."""
    return C.delivery_lateness(read_listing_events(spark, data_dir))


# Export files ---------------------------------------------------------------

def listing_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export files, quarantining rejects, and returns the rows."""
    return EX.load_exports(read_listing_files(spark, data_dir), _writer(spark, "export_load"))


def listing_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the load rejects, one row per rejection, with the reason."""
    return X.export_rejects(read_listing_files(spark, data_dir))


def listing_export_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and header field, the type its values would be read as."""
    return X.export_schema_report(read_listing_files(spark, data_dir))


def export_large_expensive_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large expensive listings per city, straight from the export files."""
    return EX.large_expensive_by_city(read_listing_files(spark, data_dir),
                                      _writer(spark, "export_large_expensive_by_city"))


def export_price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per city and price band, straight from the export files."""
    return EX.price_band_counts(read_listing_files(spark, data_dir),
                                _writer(spark, "export_price_band_counts"))
