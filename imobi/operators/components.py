"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imobi.session import ensure_spark_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_spark_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _mark(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns of one orderable type, in any direction and with
    repeats.  Returns node, root for every node that some link joins to a
    smaller one; all other nodes are their own root.  Rounds of large and
    small stars point all neighbours of a node to the smallest of them.  That
    smallest one is found before the shuffle; the join that hands it to the
    neighbours does bring all links of a node together.
    """
    a, b = links.columns
    links = _cut(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .filter("u <> v").distinct())
    mark = _mark(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        links = (both.filter("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct())
        links = _cut(links)
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = _cut(links.join(least, "u")
                    .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                    .select("e.*").filter("u <> v").distinct())
        now = _mark(links)
        if now == mark:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now
