"""Values of a row's group, with keys that hold most rows."""

from pyspark.sql import functions as F

from imobi.operators.joins import with_group_least


def test_frequent_keys_get_the_same_values_as_others(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 2).otherwise(F.when(F.col("id") % 7 > 0, F.col("id") % 9000))
    rows = spark.range(40_000).select(key.alias("k"), (F.col("id") * 31 % 40_009).alias("v"))
    least = rows.groupBy("k").agg(F.min("v").alias("least")).collect()
    got = with_group_least(rows, "k", "v", "least")
    assert got.count() == 40_000 and got.columns == ["k", "v", "least"]
    assert {(r.k, r.least) for r in got.select("k", "least").distinct().collect()} == {(r.k, r.least) for r in least}
    assert with_group_least(rows.limit(0), "k", "v", "least").count() == 0
