"""Jobs that start from raw listing export files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from imobi.plans import reports as R
from imobi.sources import export_files as X
from imobi.sources.sinks import TableWriter


def load_exports(lines: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Typed rows of the export files; rejects go to a quarantine table."""
    if writer is None:
        return X.load_export_rows(lines)
    headers = X.materialized_headers(lines)
    writer.write("export_rejects", X.export_rejects(lines, headers))
    return writer.write("export_rows", X.load_export_rows(lines, headers))


def large_expensive_by_city(lines: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Large expensive listings per city, straight from the export files."""
    rows = load_exports(lines, writer)
    counts = R.large_expensive_by_city(rows)
    if writer is None:
        return counts
    writer.write("large_expensive_listings", R.large_expensive_listings(rows))
    return writer.write("large_expensive_by_city", counts)


def price_band_counts(lines: DataFrame, writer: TableWriter | None = None) -> DataFrame:
    """Listings per city and price band, straight from the export files."""
    rows = load_exports(lines, writer)
    counts = R.price_band_counts(rows)
    if writer is None:
        return counts
    return writer.write("price_band_counts", counts)
