"""Sorts, top-k and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_key(column: str, descending: bool = False) -> Column:
    """Sort key with Spark's default null placement: nulls first when
    ascending, last when descending."""
    c = F.col(column)
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def sort_rows(df: DataFrame, key: str, descending: bool = False,
              tiebreak: Sequence[str] = ()) -> DataFrame:
    """Global sort on ``key`` then the ``tiebreak`` columns, ascending.

    The range partitioner behind a global sort cannot split rows that are
    equal in every sort key, so a value shared by a large share of the rows
    (or a large group of repeated rows) would land in one task.  A final
    per-row key spreads such runs over the sampled ranges; it only orders
    rows that are otherwise equal and is dropped from the output.
    """
    order = [sort_key(key, descending)] + [F.col(t).asc_nulls_first() for t in tiebreak]
    spread = "_row_spread"
    return (df.withColumn(spread, F.monotonically_increasing_id())
            .orderBy(*order, F.col(spread))
            .drop(spread))


def top_k(df: DataFrame, key: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``key`` (nulls last), ties broken by
    the ``tiebreak`` columns ascending.  Runs as a per-partition top-k and
    one merge of ``k`` rows per partition, never a full sort."""
    order = [sort_key(key, True)] + [F.col(t).asc_nulls_first() for t in tiebreak]
    return df.orderBy(*order).limit(k)


def bottom_k(df: DataFrame, key: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the smallest ``key``; nulls come first."""
    order = [sort_key(key, False)] + [F.col(t).asc_nulls_first() for t in tiebreak]
    return df.orderBy(*order).limit(k)


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, so a preview is repeatable."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark place a partial group limit before the
    shuffle, so each map task sends at most ``k`` rows per group and a hot
    group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))
