"""Near-duplicate documents by one-permutation MinHash.

Every document is the set of its five-word shingles.  One hash per shingle
fills 128 bins with their smallest value; an empty bin borrows from a bin
chosen by a fixed random order of its own (optimal densification).  Bands of
four bins become bucket keys.  A bucket's candidate pairs form two stars: each
document is compared with the one of smallest id and with one drawn by hash,
so n documents give fewer than 2 n pairs.  The drawn centers differ between
the 32 bands, which connects documents that are close to each other but not to
the first.  Candidates are confirmed on the full shingle sets.

Stars leave out pairs of two other members.  Where such members of a bucket are
not in one group yet, all of them are compared on their full shingle sets, in
tiles of bounded size, so every pair that shares a bucket is settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imobi.llm.tables import cut, stored
from imobi.llm.text_arrays import mixed, shingle_sets, text_slices
from imobi.operators.components import components
from imobi.operators.joins import join_small_side

BINS = 128
BAND_ROWS = 4
MIN_SIMILARITY_PERCENT = 75
TILE = 512
TILE_BYTES = 8 << 20
OVERLAP_COLUMNS = 4096

_RANDOM = np.random.default_rng(7)
_BORROW_ORDER = np.argsort(_RANDOM.random((BINS, BINS)), axis=1)
_BIN_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
_BAND_CODES = _RANDOM.integers(1, 1 << 63, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

FEATURES = "id bigint, n_shingles bigint, n_bytes bigint, set_a bigint, set_b bigint, bands array<bigint>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified bin minima of a sorted, non-empty shingle set."""
    first = np.searchsorted(shingles, _BIN_EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    source = np.arange(BINS)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = _BORROW_ORDER[empty]
        source[empty] = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
    return shingles[first[source]]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    keys = (signature(shingles) * _BAND_CODES).reshape(-1, BAND_ROWS).sum(axis=1)
    return mixed(keys + np.arange(len(keys), dtype=np.uint64)).view(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for own in shingle_sets(batch.column("text")):
            code = mixed(own)
            rows.append((len(own), int(code.sum().view(np.int64)),
                         int(np.bitwise_xor.reduce(mixed(code + np.uint64(1)), initial=np.uint64(0)).view(np.int64)),
                         band_keys(own) if len(own) else None))
        n, a, b, bands = zip(*rows) if rows else ((), (), (), ())
        n_bytes = pc.binary_length(batch.column("text")).cast(pa.int64())
        yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), n_bytes, pa.array(a, pa.int64()),
                               pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                              ["id", "n_shingles", "n_bytes", "set_a", "set_b", "bands"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("text_u"), batch.column("text_v")
        keep = np.zeros(len(batch), bool)
        for lo, hi in text_slices(left):
            pairs = zip(shingle_sets(left.slice(lo, hi - lo)), shingle_sets(right.slice(lo, hi - lo)))
            for at, (x, y) in enumerate(pairs, lo):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[at] = 100 * both >= MIN_SIMILARITY_PERCENT * (len(x) + len(y) - both)
        yield batch.select(["u", "v"]).filter(pa.array(keep))


def _shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    codes = np.concatenate(sets)
    order = np.argsort(codes)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]
    fresh = np.diff(codes[order], prepend=~codes[order[:1]]) != 0
    column = np.cumsum(fresh) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.cumsum(fresh[common]) - 1
    both = np.diag([len(x) for x in sets]).astype(np.int64)
    cuts = np.searchsorted(column, np.arange(0, len(column) + OVERLAP_COLUMNS, OVERLAP_COLUMNS))
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if lo == hi:
            break
        held = np.zeros((len(sets), OVERLAP_COLUMNS), np.float32)
        held[owner[lo:hi], column[lo:hi] % OVERLAP_COLUMNS] = 1
        both += (held @ held.T).astype(np.int64)
    return both


def _linked(table: pa.Table) -> pa.Table:
    """Links that join the groups of the documents in one pair of tiles."""
    ids, root, tile = (table.column(c).to_numpy() for c in ("id", "root", "tile"))
    apart = root[:, None] != root[None]
    if tile.min() != tile.max():
        apart &= tile[:, None] != tile[None]
    lowest = ids.copy()
    if apart.any():
        sets = list(shingle_sets(table.column("text").combine_chunks()))
        sizes, both = np.array([len(x) for x in sets]), _shared_sizes(sets)
        a, b = np.nonzero(apart & (100 * both >= MIN_SIMILARITY_PERCENT * (sizes[:, None] + sizes[None] - both)))
        while True:
            lower = lowest.copy()
            np.minimum.at(lower, a, lowest[b])
            if (lower == lowest).all():
                break
            lowest = lower
    linked = lowest != ids
    return pa.table({"u": ids[linked], "v": lowest[linked]})


def _bucket_members(classes: DataFrame) -> DataFrame:
    """Members of all buckets with two or more, and the centers of their stars."""
    members = classes.select(F.col("rep").alias("v"), "n_bytes", F.explode("bands").alias("bucket"))
    drawn = F.min_by("v", F.xxhash64("bucket", "v"))
    centers = (members.groupBy("bucket")
               .agg(F.array(F.min("v"), drawn).alias("centers"), F.count("*").alias("n"))
               .filter("n > 1").drop("n"))
    return members.join(centers, "bucket")


def _candidates(members: DataFrame) -> DataFrame:
    return (members.select(F.explode("centers").alias("c"), "v").filter("c <> v")
            .select(F.least("c", "v").alias("u"), F.greatest("c", "v").alias("v")).distinct())


def _links_beside_centers(members: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between members of a bucket that were compared with its centers
    only and are in different groups so far."""
    others = (members.filter("not array_contains(centers, v)").join(roots, F.col("v") == F.col("node"), "left")
              .select("bucket", F.col("v").alias("id"), "n_bytes", F.coalesce("root", "v").alias("root")))
    tiles = F.ceil(F.greatest(F.count("*") / TILE, F.sum("n_bytes") / TILE_BYTES)).cast("int")
    unsettled = (others.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), tiles.alias("tiles"))
                 .filter("lo <> hi").select("bucket", "tiles"))
    placed = cut(others.join(unsettled, "bucket").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                 .select("bucket", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                         "tile", "id", "root"))
    needed = texts.join(placed.select("id").distinct(), "id", "left_semi")
    return placed.join(needed, "id").groupBy("bucket", "low", "high").applyInArrow(_linked, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose shingle sets have a similarity of 0.75 or more.

    Returns one row per input row: the id, n_shingles (size of its set),
    component_id (smallest id reachable over links, itself included) and kept
    (whether the id is the component's).  Ids are whole numbers.  Rows that
    share an id are one document: their groups are joined.  A text without
    words, empty or null, is linked with nothing; so is a row without an id,
    which is kept with a null component_id.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    features = stored(texts.mapInArrow(_features, FEATURES), "minhash-features")

    # Equal sets form one class; only its smallest id meets other documents.
    worded = features.filter("n_shingles > 0 and id is not null")
    classes = stored(worded.groupBy("set_a", "set_b")
                     .agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands"),
                          F.max("n_bytes").alias("n_bytes")), "minhash-classes")
    members = cut(_bucket_members(classes))
    pairs = cut(_candidates(members))

    ids = pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    needed = stored(texts.join(ids, "id", "left_semi"), "minhash-texts")
    links = (pairs.join(needed.toDF("u", "text_u"), "u").join(needed.toDF("v", "text_v"), "v")
             .mapInArrow(_confirmed, "u bigint, v bigint"))

    mapped = stored(features.drop("bands", "n_bytes").join(classes.drop("bands", "n_bytes"), ["set_a", "set_b"], "left")
                    .select("id", "n_shingles", F.coalesce(F.expr("if(n_shingles > 0, rep, null)"), "id").alias("rep")),
                    "minhash-rows")
    shared = (mapped.groupBy("id").agg(F.min("rep").alias("lo"), F.max("rep").alias("hi"))
              .filter("lo <> hi").select("id", "lo"))
    links = links.unionByName(mapped.join(shared, "id").select(F.col("rep").alias("u"), F.col("lo").alias("v")))

    roots = components(links)
    more = cut(_links_beside_centers(members, roots, texts))
    if not more.isEmpty():
        roots = components(roots.toDF("u", "v").unionByName(more))
    component = F.coalesce("root", "rep")
    return (mapped.join(roots, mapped.rep == roots.node, "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, with one document of each near-duplicate
    group: the one of smallest id.  Of rows that share an id one stays; rows
    without an id all stay."""
    names = docs.columns
    slots = [f"c{i}" for i in range(len(names))]
    key = slots[names.index(id_col)]
    verdicts = (near_duplicates(docs, id_col, text_col).filter(F.col(id_col).isNotNull())
                .groupBy(F.col(id_col).alias("id")).agg(F.min("kept").alias("stays"), F.count("*").alias("n"))
                .filter("not stays or n > 1"))
    rows = join_small_side(docs.toDF(*slots), verdicts, F.col(key) == F.col("id"), how="left").filter("coalesce(stays, true)")
    once = rows.filter("n is null or n = 1").select(slots)
    return once.unionByName(rows.filter("n > 1").select(slots).dropDuplicates([key])).toDF(*names)
