"""Projections, filters and segment labels."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMPARE = {
    "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
    "==": operator.eq, "!=": operator.ne,
}


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns by name; columns not in ``mapping`` pass through."""
    return df.withColumnsRenamed(dict(mapping))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps the named columns in the given order."""
    return df.select(*columns)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Appends (or replaces) a computed column and keeps the rest."""
    return df.withColumn(name, expr)


def compare(column: str, op: str, value) -> Column:
    """``column <op> value``; null when the column is null, so nulls drop out
    of a filter built from it."""
    try:
        fn = _COMPARE[op]
    except KeyError as err:
        raise ValueError(f"unsupported comparison {op!r}") from err
    return fn(F.col(column), F.lit(value))


def filter_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Rows where ``column <op> value`` holds."""
    return df.where(compare(column, op, value))


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows where every predicate holds (a null counts as false)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def filter_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column <= high``, inclusive at both ends."""
    return df.where(F.col(column).between(low, high))


def split_by_threshold(df: DataFrame, column: str, threshold,
                       labels: tuple[str, str] = ("below", "above"),
                       label_column: str = "segment") -> DataFrame:
    """Labels rows strictly below or strictly above ``threshold``.

    Rows equal to the threshold, and null rows, are in neither segment and
    are dropped.  One pass over the input labels both segments.
    """
    c = F.col(column)
    label = F.when(c < threshold, F.lit(labels[0])).when(c > threshold, F.lit(labels[1]))
    return df.withColumn(label_column, label).where(F.col(label_column).isNotNull())


def split_by_range(df: DataFrame, column: str, low, high,
                   labels: tuple[str, str, str] = ("below", "within", "above"),
                   label_column: str = "segment") -> DataFrame:
    """Labels rows below ``low``, within ``[low, high]`` or above ``high``.

    Null rows are in no segment and are dropped.
    """
    c = F.col(column)
    label = (F.when(c < low, F.lit(labels[0]))
             .when(c <= high, F.lit(labels[1]))
             .when(c > high, F.lit(labels[2])))
    return df.withColumn(label_column, label).where(F.col(label_column).isNotNull())
