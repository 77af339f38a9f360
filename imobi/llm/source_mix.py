"""Mixes document sources to target shares of words.

Sources get targets by weight, in words.  A source whose target exceeds its
size is first taken whole, as often as it fits (complete epochs); the rest is a
weighted random selection without replacement after Efraimidis and Spirakis:
each document draws an exponential key divided by its quality weight, and the
source's documents are taken in key order until the words run out.

The prefix sums behind that never sort a whole source: keys fall into narrow
bands, band totals locate the one band in which the words run out, and only
that band is sorted.  What is left of the plan is one row per source with its
last key, so choosing documents is a comparison where they lie, and their texts
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imobi.llm.tables import stored
from imobi.operators.joins import join_small_side

KEY_BANDS = 1024
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight: 1 for texts whose words have a usual mean length, else a half."""
    return F.when((F.length(text) / F.greatest(size, F.lit(1))).between(4, 12), 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   share: float = MIX_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds target to one row per source (source, source_size).

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``max_epochs`` times
    its source; the excess goes to the others by weight until none is above.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cap = F.col("source_size") * float(max_epochs)
    # Sources fill up in the order of cap / weight.  The level is the words per
    # unit of weight left when only the sources before one are full; the true
    # level is the highest of those that its own source does not reach.
    by_level = Window.orderBy("full_at", F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = (sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights)))
              .withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(every) * share - full)
              .withColumn("level", F.col("left") / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))))
    level = F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(every)
    return (ranked.withColumn("level", level)
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _drawn(docs: DataFrame, id_col: str, text_col: str, source_col: str, weight: Column | None, seed: int) -> DataFrame:
    """Each row as a struct, with its source, size and place in the drawing order."""
    size = word_count(F.col(text_col))
    weight = prose_weight(F.col(text_col), size) if weight is None else weight
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), size.alias("size"),
                       F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(1e-6)).alias("weight"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    return rows.withColumn("place", F.struct((-F.log(uniform) / F.col("weight")).alias("key"), "draw")).drop("weight", "draw")


def _plan(drawn: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Per source: its size, target, whole epochs and the last place taken beyond them."""
    band = F.floor(F.col("place.key") * KEY_BANDS)
    narrow = stored(drawn.select("source", "size", "place", band.alias("band")), "mix-sizes")
    bands = narrow.groupBy("source", "band").agg(F.sum("size").alias("words"))
    targets = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = stored(targets.withColumn("epochs", epochs)
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    in_order = Window.partitionBy("source").orderBy("band")
    t = targets.select(F.col("source").alias("s"), "rest")
    same = F.col("source").eqNullSafe(F.col("s"))
    edge = (join_small_side(bands.withColumn("before", F.sum("words").over(in_order) - F.col("words")), t, same,
                            materialize=False)
            .filter("before <= rest and before + words >= rest")
            .groupBy("s").agg(F.min(F.struct("band", "before", "rest")).alias("e"))
            .select("s", F.col("e.band").alias("edge"), "e.before", "e.rest"))
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy("source", "place")
    last = (join_small_side(narrow, edge, same & (F.col("band") == F.col("edge")))
            .withColumn("upto", F.col("before") + F.sum("size").over(within) - F.sum("size").over(peers) / 2)
            .groupBy("source", "edge").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("last"))
            .select(F.col("source").alias("s"), "edge", "last"))
    return (targets.join(last, same, "left")
            .select(F.col("source").alias("s"), "source_size", "target", "epochs", "edge", "last"))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weight: Column | None = None, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
               max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    One row per input row: row (the whole input row), size (its words, 0 for a
    null text), source_size, target (of its source, in words) and copies.
    ``weight`` is the quality weight of a document, by default
    :func:`prose_weight`; a null or non-positive one counts as very small.
    Rows equal in id and text are drawn together.  A null source is a source.
    The same input always gives the same mix.
    """
    drawn = _drawn(docs, id_col, text_col, source_col, weight, seed)
    plan = _plan(drawn, weights, share, max_epochs)
    band = F.floor(F.col("place.key") * KEY_BANDS)
    taken = (band < F.col("edge")) | ((band == F.col("edge")) & (F.col("place") <= F.col("last")))
    joined = join_small_side(drawn, plan, F.col("source").eqNullSafe(F.col("s")))
    return joined.select("row", "size", "source_size", "target",
                         (F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; see :func:`mixed_rows`."""
    rows = mixed_rows(docs, **options)
    return rows.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
