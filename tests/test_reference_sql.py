"""Every report with an exact answer against its reference SQL in DuckDB."""

import os

import pytest
from compare import compare, duckdb_result
from conftest import data_root

from imobi.plans import operator_runs, runners
from imobi.plans.sql import load, names

# Reports whose row order is part of the answer.
ORDERED = {"recent_premium_listings", "multi_bath_listings", "listings_by_price",
           "top_priced_listings", "cheapest_listings", "price_by_district",
           "job_price_by_bedroom_band", "price_by_bedroom_band", "sort_rows", "top_k",
           "bottom_k", "series_extremes"}
# Within equal sort keys the order is free; compare those as multisets.
TIES_FREE = {"listings_by_price", "multi_bath_listings", "recent_premium_listings", "sort_rows",
             "top_k", "bottom_k"}


def runner(name):
    if name.startswith("job_"):
        return getattr(runners, name[len("job_"):] + "_job")
    return getattr(runners, name, None) or getattr(operator_runs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = runner(name)(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_result(load(name), data_dir)
    assert df.columns == cols
    ordered = name in ORDERED and name not in TIES_FREE
    diff = compare(rows, expected, ordered=ordered)
    assert diff is None, diff


def test_job_publishes_its_tables(spark, sf001):
    import glob

    from imobi.plans import jobs as J
    from imobi.session import new_run_dir
    from imobi.sources.sinks import TableWriter
    from imobi.sources.tables import read_listings

    writer = TableWriter(spark, new_run_dir(spark, "test-job"))
    result = J.large_expensive_by_city(read_listings(spark, sf001), writer)
    assert set(writer.written) == {"large_expensive_listings", "job_large_expensive_by_city",
                                   "job_large_expensive_by_city_series"}
    for path in writer.written.values():
        assert glob.glob(path.replace("file:", "") + "/_SUCCESS")
    series = spark.read.parquet(writer.written["job_large_expensive_by_city_series"])
    assert series.columns == ["series", "category", "value", "error"]
    assert series.count() == result.count()
