"""Physical plan shape: the properties the jobs rely on at scale.

These checks read Spark's formatted plan: filters reach the Parquet scan,
only the needed columns are read, aggregates combine map-side, hot groups
are limited before the shuffle, and no Python UDF runs in the reports.
"""

import re

import pytest

from imobi.operators import changes as C
from imobi.plans import reports as R
from imobi.plans import series as SE
from imobi.sources import export_files as X
from imobi.sources.tables import read_listing_events, read_listing_files, read_listings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + \
        df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def listings(spark, sf001):
    return read_listings(spark, sf001)


def test_filters_pushed_and_columns_pruned(listings):
    text = formatted(R.large_expensive_listings(listings))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(area_m2,100\.0\).*GreaterThan\(price,1000000\.0\)", text)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "description" not in read_schema and "listed_at" not in read_schema


def test_group_reports_aggregate_map_side(listings):
    for df in (R.price_by_center_zone(listings), R.price_band_counts(listings),
               R.city_price_profile(listings), R.latest_listing_rows(listings)):
        text = formatted(df)
        assert text.count("HashAggregate") + text.count("ObjectHashAggregate") + \
            text.count("SortAggregate") >= 2
        assert "Exchange" in text


def test_labelled_segments_take_one_scan(listings):
    for df in (R.price_by_center_zone(listings), R.price_band_counts(listings)):
        assert len(re.findall(r"^\(\d+\) Scan parquet", formatted(df), re.M)) == 1


def test_no_sort_below_aggregates(listings):
    text = formatted(R.price_by_bedroom_band(listings))
    # The only sort is of the final three rows, after the last aggregate.
    assert len(re.findall(r"^\(\d+\) Sort", text, re.M)) <= 1
    assert "rangepartitioning" not in formatted(R.multi_bath_price_by_city(listings))


def test_top_k_per_city_limits_before_shuffle(listings):
    text = formatted(R.top_listings_per_city(listings))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_k_without_full_sort(listings):
    text = formatted(R.top_priced_listings(listings))
    assert "TakeOrderedAndProject" in text


def test_no_python_in_reports(listings, spark, sf001):
    events = read_listing_events(spark, sf001)
    lines = read_listing_files(spark, sf001)
    frames = [R.price_by_location(listings), R.listing_value_checks(listings),
              R.duplicate_listing_rows(listings), SE.bedroom_band_series(listings),
              C.current_state(events),
              X.load_export_rows(lines), X.export_schema_report(lines)]
    for df in frames:
        text = formatted(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_change_feed_state_is_a_two_phase_aggregate(spark, sf001):
    text = formatted(C.current_state(read_listing_events(spark, sf001)))
    assert "Window" not in text
    # Partial aggregate on the map side, final aggregate after the shuffle.
    assert len(re.findall(r"^\(\d+\) (Sort|Hash)Aggregate", text, re.M)) >= 2


def test_duplicate_rows_shuffle_digest_not_text(listings):
    text = formatted(R.duplicate_listing_rows(listings))
    exchange = re.search(r"\(\d+\) Exchange\s+Input \[\d+\]: \[([^\]]*)\]", text).group(1)
    assert "description" not in exchange.replace("_sha_description", "")


def test_market_spells_scan_is_range_partitioned(spark, sf001):
    """The ordered scan reads checkpointed range partitions with Arrow-batched
    Python, not a window per listing."""
    text = formatted(C.market_spells(read_listing_events(spark, sf001)))
    assert "MapInPandas" in text or "PythonMapInArrow" in text or "MapInArrow" in text
    assert "Window" not in text


def test_small_side_broadcast_only_within_bound(spark):
    from imobi.operators.joins import join_small_side

    big = spark.range(0, 5000).withColumnRenamed("id", "k")
    small = spark.range(0, 50).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = join_small_side(big, small, "k", max_rows=100)
        beyond = join_small_side(big, small, "k", max_rows=10)
        assert "BroadcastHashJoin" in formatted(within)
        assert "BroadcastHashJoin" not in formatted(beyond)
        assert within.count() == beyond.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
