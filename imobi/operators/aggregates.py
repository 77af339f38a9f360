"""Grouped and whole-table statistics.

Every function here is a single ``groupBy().agg()`` of built-in aggregates,
which Spark runs as a partial aggregate before the shuffle and a final one
after it.  A hot group (one city holding a large share of the rows) is thus
reduced on every map task first and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imobi.functions.expressions import round_half_even


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _maybe_round(c: Column, scale: int | None) -> Column:
    return c if scale is None else round_half_even(c, scale)


def global_mean_stddev(df: DataFrame, measure: str, mean_name: str = "mean",
                       stddev_name: str = "stddev", mean_scale: int | None = None,
                       stddev_scale: int | None = 2) -> DataFrame:
    """One row over the whole input: the mean and sample deviation of
    ``measure``.  Nulls are ignored; with no values both are null and with one
    value the deviation is null.  By default only the deviation is rounded."""
    return df.agg(
        _maybe_round(F.avg(measure), mean_scale).alias(mean_name),
        _maybe_round(F.stddev_samp(measure), stddev_scale).alias(stddev_name),
    )


def group_count(df: DataFrame, key: str, name: str = "listing_count") -> DataFrame:
    """Per key value, the number of rows whose key is not null.

    The count is of the key column itself, so the null key forms a group
    whose count is 0.  Keys without rows are absent.
    """
    return df.groupBy(key).agg(F.count(key).alias(name))


def group_mean(df: DataFrame, keys: str | Sequence[str], measure: str,
               name: str = "mean", scale: int | None = None) -> DataFrame:
    """Mean of ``measure`` per group, optionally rounded half-even."""
    return df.groupBy(*_keys(keys)).agg(_maybe_round(F.avg(measure), scale).alias(name))


def group_mean_stddev(df: DataFrame, keys: str | Sequence[str], measure: str,
                      mean_name: str = "mean", stddev_name: str = "stddev",
                      scale: int | None = None) -> DataFrame:
    """Mean and sample deviation of ``measure`` per group (unrounded by
    default).  A group whose values are all null keeps its row, with nulls."""
    return df.groupBy(*_keys(keys)).agg(
        _maybe_round(F.avg(measure), scale).alias(mean_name),
        _maybe_round(F.stddev_samp(measure), scale).alias(stddev_name),
    )


def group_min_max(df: DataFrame, keys: str | Sequence[str], measure: str,
                  min_name: str = "minimum", max_name: str = "maximum",
                  scale: int | None = 2) -> DataFrame:
    """Smallest and largest value per group, as doubles, rounded half-even."""
    return df.groupBy(*_keys(keys)).agg(
        _maybe_round(F.min(measure).cast("double"), scale).alias(min_name),
        _maybe_round(F.max(measure).cast("double"), scale).alias(max_name),
    )


def group_stats(df: DataFrame, keys: str | Sequence[str], measure: str,
                scale: int | None = 2, prefix: str = "",
                suffix: str = "_price") -> DataFrame:
    """Mean, minimum, maximum and sample deviation per group in one pass."""
    return df.groupBy(*_keys(keys)).agg(
        _maybe_round(F.avg(measure), scale).alias(f"{prefix}mean{suffix}"),
        _maybe_round(F.min(measure).cast("double"), scale).alias(f"{prefix}min{suffix}"),
        _maybe_round(F.max(measure).cast("double"), scale).alias(f"{prefix}max{suffix}"),
        _maybe_round(F.stddev_samp(measure), scale).alias(f"{prefix}stddev{suffix}"),
    )


def group_mean_abs_deviation(df: DataFrame, keys: str | Sequence[str], measure: str,
                             scale: int | None = 2, few_groups: bool = False) -> DataFrame:
    """Per group, the mean of ``measure`` and the mean absolute deviation from it.

    A first aggregate finds each group's mean; the means are joined back to
    the rows and a second aggregate averages ``|value - mean|``.  The join
    side holds one row per group.  Pass ``few_groups=True`` only when the
    keys take a small fixed set of values (such as three bands): the means
    are then broadcast and the rows are never shuffled for the join.
    Otherwise adaptive execution chooses after measuring the means, and no
    task ever holds a whole group either way.
    """
    keys = _keys(keys)
    values = df.select(*keys, F.col(measure).alias("_v"))
    renamed = [f"_k{i}" for i in range(len(keys))]
    means = (values.groupBy(*keys).agg(F.avg("_v").alias("_mean"))
             .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_mean"))
    # Null-safe equality keeps the null group.
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    joined = values.join(F.broadcast(means) if few_groups else means, on=cond, how="inner")
    dev = joined.groupBy(*keys, "_mean").agg(
        F.avg(F.abs(F.col("_v") - F.col("_mean"))).alias("_mad"))
    return dev.select(
        *keys,
        _maybe_round(F.col("_mean"), scale).alias("mean_" + measure),
        _maybe_round(F.col("_mad"), scale).alias("mean_abs_deviation"),
    )


def approx_percentiles(df: DataFrame, keys: str | Sequence[str], measure: str,
                       quantiles: Sequence[float], names: Sequence[str],
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``measure`` per group from mergeable sketches.

    ``percentile_approx`` keeps a bounded quantile summary per group on each
    map task and merges summaries after the shuffle, so memory does not grow
    with the group size.  Each answer is an input value whose rank is within
    ``n / accuracy`` of the exact one.
    """
    keys = _keys(keys)
    pct = F.percentile_approx(measure, list(quantiles), accuracy)
    return (df.where(F.col(measure).isNotNull())
            .groupBy(*keys).agg(pct.alias("_q"), F.count(measure).alias("_n"))
            .select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "_n"))


def approx_distinct(df: DataFrame, keys: str | Sequence[str], column: str,
                    name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of ``column``
    per group; ``rsd`` is the relative standard deviation of the estimate."""
    return df.groupBy(*_keys(keys)).agg(F.approx_count_distinct(column, rsd).alias(name))
