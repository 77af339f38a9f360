"""Data-quality profiles and plausibility checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, the number of null values and the table's row count.

    One aggregate computes every count in a single scan; the one-row result
    is then unpivoted to one row per column.  Empty strings are not null.
    """
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', coalesce(_n{i}, 0L)" for i, c in enumerate(columns))
    return counts.select(
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"),
        F.col("_total").alias("total_rows"),
    )


def rule_violations(df: DataFrame, rules: Sequence[tuple[str, Column]],
                    keep: Sequence[str], rule_name: str = "rule") -> DataFrame:
    """One row per input row and broken rule.

    ``rules`` pairs a rule name with a condition that is true when the row
    breaks it; a null condition (a missing value) is not a violation.  Rows
    breaking no rule give nothing.
    """
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    broken = F.filter(flags, lambda x: x.isNotNull())
    return df.select(*keep, F.explode(broken).alias(rule_name))
