"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imobi.session import ensure_spark_checkpoint_dir

# About 10 MB of narrow rows: the size Spark itself broadcasts by default.
DEFAULT_MAX_BROADCAST_ROWS = 50_000
# Header, fixed-width fields and hash table entry of a narrow row in memory.
_ROW_OVERHEAD_BYTES = 80


def join_small_side(big: DataFrame, small: DataFrame, on: str | Sequence[str] | Column,
                    how: str = "inner",
                    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                    materialize: bool = True,
                    max_bytes: int | None = None) -> DataFrame:
    """Joins ``big`` with ``small``, broadcasting ``small`` only when it is
    proven small.

    ``small`` is computed once into a checkpoint in the shared checkpoint
    folder (nothing stays cached in executor memory) and counted with a
    limit.  Within the bound it is broadcast and ``big`` is joined where it
    lies, without a shuffle; beyond it the join is an ordinary shuffle join,
    where adaptive execution still splits skewed keys.  For narrow rows,
    ``max_bytes`` bounds their size instead of their number.  Pass
    ``materialize=False`` when ``small`` is already stored or checkpointed.
    """
    if materialize:
        ensure_spark_checkpoint_dir(small.sparkSession)
        small = small.checkpoint(eager=True)
    if max_bytes is None:
        fits = small.limit(max_rows + 1).count() <= max_rows
    else:
        text = F.octet_length(F.concat_ws("", *[F.col(c).cast("string") for c in small.columns]))
        fits = (small.agg(F.sum(text + _ROW_OVERHEAD_BYTES)).first()[0] or 0) <= max_bytes
    side = F.broadcast(small) if fits else small
    return big.join(side, on=on, how=how)


# Keys with a larger share of the rows are looked up; there are fewer than 1 / share of them.
FREQUENT_SHARE = 0.002
_SAMPLED = 0.02
_SEEN = 20


def with_group_least(rows: DataFrame, key: str, value: str, to: str) -> DataFrame:
    """Adds the smallest ``value`` among all rows of the same ``key``.

    Rows meet by key in one shuffle.  That would gather all rows of a key in one
    task, so keys that hold a large share of the rows are looked for in a
    sample; their few values are added where the rows lie.  The sample decides
    how a row gets its value, never which.  ``rows`` is read several times and
    should be stored.  Rows without a key form a group like any other.
    """
    sample = rows.select(key).where(F.col(key).isNotNull()).sample(_SAMPLED, seed=1)
    often = F.col("n") >= max(_SEEN, sample.count() * FREQUENT_SHARE)
    keys = [row[0] for row in sample.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(often).collect()]
    few = rows
    if keys:
        frequent = F.coalesce(F.col(key).isin(keys), F.lit(False))
        few, many = rows.where(~frequent), rows.where(frequent)
        least = F.create_map(*[F.lit(x) for row in many.groupBy(key).agg(F.min(value)).collect() for x in row])
    few = few.withColumn(to, F.min(value).over(Window.partitionBy(key)))
    return few.unionByName(many.withColumn(to, least[F.col(key)])) if keys else few
