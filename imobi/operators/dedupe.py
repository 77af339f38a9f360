"""Row identity: exact repeats and the latest version of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, report: Sequence[str],
                   hashed: Sequence[str] = (), name: str = "copies") -> DataFrame:
    """Rows that occur more than once with equal values in every column.

    Two nulls count as equal.  Columns listed in ``hashed`` (long free text)
    take part through their SHA-256 digest, so the shuffle moves a fixed 32
    bytes for them instead of the text.  Returns the ``report`` columns and the
    number of copies of each repeated row.
    """
    hashed = list(hashed)
    plain = [c for c in df.columns if c not in hashed]
    keys = [F.col(c) for c in plain] + [
        F.sha2(F.col(c).cast("string"), 256).alias(f"_sha_{c}") for c in hashed
    ]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return grouped.where(F.col(name) > 1).select(*report, name)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str],
                   carry: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one that is greatest in ``order`` (compared
    left to right, a null ranking lowest), with the ``carry`` columns taken
    from that row.

    Runs as ``max(struct(...))``, an ordinary aggregate that Spark combines on
    every map task before the shuffle, so a key with very many versions is
    reduced in parallel rather than sorted in one task.
    """
    order = list(order)
    carry = [c for c in carry if c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + carry])).alias("_latest")
    return (df.groupBy(key).agg(packed)
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in order + carry]))
