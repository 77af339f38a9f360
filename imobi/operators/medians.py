"""Exact medians of groups of any size.

No group is sorted or gathered.  One pass counts each group's values in bins
between its smallest and largest; the next looks only into the bin that holds
the middle, and so on until few values are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imobi.operators.joins import join_small_side
from imobi.session import ensure_spark_checkpoint_dir

BINS = 1000
FEW = 10_000


def medians(rows: DataFrame, group: str, value: str, few: int = FEW) -> DataFrame:
    """The median of ``value`` per ``group``: the middle value, or the mean of the middle two.

    Null values don't count, and a group without others has no row; the null
    group is one of its own.  Returns the group and ``median``.
    """
    ensure_spark_checkpoint_dir(rows.sparkSession)
    values = rows.select(F.col(group).alias("of"), F.col(value).cast("double").alias("v")).where("v is not null")
    # One range per middle value: the values from lo to hi, n in all, of which the one after ``before`` others is wanted.
    ranges = (values.groupBy("of").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
              .select(F.col("of").alias("group"), F.posexplode(F.array(F.expr("(n - 1) div 2"), F.expr("n div 2"))).alias("middle", "before"),
                      "n", "lo", "hi").checkpoint())
    keys = ["group", "middle"]
    within = F.col("of").eqNullSafe(F.col("group")) & F.col("v").between(F.col("lo"), F.col("hi"))
    wide = (F.col("lo") < F.col("hi")) & (F.col("n") > few)
    while not ranges.where(wide).isEmpty():
        place = F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * BINS)
        bins = (join_small_side(values, ranges.where(wide), within, materialize=False)
                .groupBy(*keys, "before", F.least(place, F.lit(BINS - 1)).alias("bin"))
                .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")))
        upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("bin"))
        narrower = (bins.withColumn("upto", upto).where("upto > before and upto - n <= before")
                    .select(*keys, (F.col("before") - F.col("upto") + F.col("n")).alias("before"), "n", "lo", "hi"))
        ranges = ranges.where(~wide).unionByName(narrower).checkpoint()
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("v"))
    found = (join_small_side(values, ranges.where("lo < hi"), within, materialize=False)
             .withColumn("nth", nth).where("nth = before + 1").select("group", "v"))
    return (ranges.where("lo = hi").select("group", F.col("lo").alias("v")).unionByName(found)
            .groupBy(F.col("group").alias(group)).agg((F.sum("v") / 2).alias("median")))


def medians_and_deviations(rows: DataFrame, group: str, value: str, few: int = FEW) -> DataFrame:
    """Per group, ``median`` and ``deviation``: the median distance of its values from it."""
    middle = medians(rows, group, value, few).toDF("of", "median").checkpoint()
    apart = (join_small_side(rows.select(group, value), middle, F.col(group).eqNullSafe(F.col("of")), materialize=False)
             .select(group, F.abs(F.col(value) - F.col("median")).alias("apart")))
    deviations = medians(apart, group, "apart", few).toDF(group, "deviation")
    return deviations.join(middle, F.col(group).eqNullSafe(F.col("of"))).select(group, "median", "deviation")
