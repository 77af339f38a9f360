"""The listings state table, kept current by merging listings and change feed.

The table stores, next to each listing's visible state, what it is made of: the
listing's latest base row and the three maxima of its events (see
:mod:`imobi.operators.changes`).  The base row is kept apart, so that a newer
one without a price does not revive the price of an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imobi.operators import changes as C
from imobi.sources.sinks import KeyedTable


def upsert_into(spark: SparkSession, table_dir: str, listings: DataFrame,
                events: DataFrame) -> DataFrame:
    """Merges ``listings`` and ``events`` into the state stored under
    ``table_dir`` and returns its visible columns.

    Either table may hold everything so far or only what is new.  A merge
    writes the listings it changed; what was merged before changes nothing.
    """
    table = KeyedTable(spark, table_dir, "listing_id")
    parts = C.base_and_feed(listings, events)
    stored = table.read()
    if stored is not None:
        parts = C.newer_parts(stored.select("listing_id", "parts.*"), parts)
    table.upsert(table.next_batch(), C.merged_state(parts))
    return table.read().select(*C.STATE_COLUMNS)
