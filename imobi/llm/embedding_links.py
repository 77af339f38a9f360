"""Near-duplicate embeddings by lattice hashing.

Random projections take a unit vector to points of eight dimensions, which are
decoded to the nearest point of the E8 lattice.  Two such lattice points form a
key of one table.  A vector also enters the neighbouring cells whose lattice
points come next, so two close vectors on either side of a cell's border still
meet.  Vectors that share a cell are compared by their exact cosine.

Cells with many vectors are cut into tiles, and pairs of tiles are compared in
tasks of their own.  A task returns, for each vector, the number of its links
and enough links to connect its group, never all pairs.  A pair that shares
several cells is counted in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imobi.llm.tables import stored
from imobi.llm.text_arrays import mixed
from imobi.operators.components import components
from imobi.operators.joins import join_small_side

MIN_COSINE = 0.98
TABLES = 12
SCALE = 0.65
TILE = 512

_CELL_CODES = np.random.default_rng(8).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    gap = x[odd] - near[odd]
    worst = np.abs(gap).argmax(axis=1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point of each row and the next one of the other
    coset, in halves.  E8 is the whole-number points with an even sum and the
    same points moved by a half in every dimension."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    near, far = np.where(closer[:, None], whole, half), np.where(closer[:, None], half, whole)
    return (2 * near).astype(np.int64), (2 * far).astype(np.int64)


@lru_cache(maxsize=4)
def _projection(dimensions: int, tables: int) -> np.ndarray:
    return np.random.default_rng(dimensions).normal(size=(dimensions, tables * 16)) * SCALE


def cells(unit: np.ndarray, labels: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Keys of the cells that each vector enters: three for each table."""
    points = unit @ _projection(unit.shape[1], tables)
    keys = []
    for table in range(tables):
        (a, a2), (b, b2) = (lattice_points(points[:, at:at + 8]) for at in (16 * table, 16 * table + 8))
        for pair in ((a, b), (a2, b), (a, b2)):
            code = (np.hstack(pair).astype(np.uint64) * _CELL_CODES).sum(axis=1)
            keys.append(mixed(mixed(code + np.uint64(table)) + labels.astype(np.uint64)).view(np.int64))
    return np.stack(keys, axis=1)


def _vector_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "label", "unit", "cells"]
    for batch in batches:
        rows: dict[int, list] = {}
        for key, label, vector in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "vector"))):
            x = np.array([np.nan if v is None else v for v in vector], np.float64)
            with np.errstate(all="ignore"):
                x = x / (np.abs(x).max() if len(x) else 1.0)
                x = x / np.sqrt((x * x).sum())
            if len(x) and np.isfinite(x).all():
                rows.setdefault(len(x), []).append((key, label, x))
        for size, own in rows.items():
            ids, labels, vectors = zip(*own)
            unit = np.stack(vectors)
            keys = cells(unit, mixed(np.array(labels, np.int64).view(np.uint64) + np.uint64(size)))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(labels, pa.int64()),
                                   pa.array([x.tobytes() for x in unit], pa.binary()),
                                   pa.array(list(keys), pa.list_(pa.int64()))], names)


def _first_shared(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell that both vectors of each pair enter."""
    found = np.empty(len(a), np.int64)
    for at in range(0, len(a), 4096):
        x = keys[a[at:at + 4096]].reshape(-1, TABLES, 3, 1)
        y = keys[b[at:at + 4096]].reshape(-1, TABLES, 1, 3)
        found[at:at + 4096] = np.where(x == y, x, np.iinfo(np.int64).max).min(axis=(1, 2, 3))
    return found


def _linked(table: pa.Table) -> pa.Table:
    """Link counts and group roots of the vectors in one pair of tiles."""
    ids, tile, copies = (table.column(c).to_numpy() for c in ("id", "tile", "copies"))
    unit = np.stack([np.frombuffer(x, np.float64) for x in table.column("unit").to_pylist()])
    keys = np.array(table.column("cells").to_pylist(), np.int64)
    near = unit @ unit.T >= MIN_COSINE
    np.fill_diagonal(near, False)
    if tile.min() != tile.max():
        near &= tile[:, None] != tile[None]
    a, b = np.nonzero(near)
    mine = _first_shared(keys, a, b) == table.column("cell")[0].as_py()
    links = np.bincount(a[mine], copies[b[mine]], len(ids)).astype(np.int64)
    roots = ids.copy()
    while len(a):
        lower = roots.copy()
        np.minimum.at(lower, a, roots[b])
        if (lower == roots).all():
            break
        roots = lower
    some = near.any(axis=1)
    return pa.table({"id": ids[some], "links": links[some], "root": roots[some]})


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> DataFrame:
    """Links vectors of the same label whose cosine is at least 0.98.

    One row per input row: the id, n_links (other vectors linked directly),
    component_id (smallest id reachable over links, itself included) and kept
    (whether the id is the component's).  Ids and labels are whole numbers.
    A row without id or label, and a vector that is null, empty or zero or
    holds a null or non-finite component, is linked with nothing.  Vectors are
    compared with those of their own length.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                          F.col(vector_col).alias("vector"))
    usable = rows.filter("id is not null and label is not null and vector is not null")
    units = stored(usable.mapInArrow(_vector_rows, "id bigint, label bigint, unit binary, cells array<bigint>"), "vector-cells")

    # Equal vectors form one class, which meets others through its smallest id.
    classes = stored(units.groupBy("label", "unit").agg(F.min("id").alias("rep"), F.count("*").alias("copies"),
                                                        F.first("cells").alias("cells")), "vector-classes")
    entries = classes.select("label", "rep", F.explode(F.array_distinct("cells")).alias("cell"))
    shared = (entries.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
              .select("cell", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int")
    placed = (entries.join(shared, "cell").withColumn("tile", tile)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
              .select("rep", "cell", "tile", "low", "high"))
    compared = stored(placed.join(classes.drop("label"), "rep")
                      .select(F.col("rep").alias("id"), "cell", "tile", "low", "high", "unit", "cells", "copies")
                      .groupBy("cell", "low", "high").applyInArrow(_linked, "id bigint, links bigint, root bigint"),
                      "vector-links")
    roots = components(compared.select("id", "root"))
    near = compared.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    known = (units.drop("cells").join(classes.drop("cells"), ["label", "unit"])
             .join(near, "rep", "left").join(roots, F.col("rep") == F.col("node"), "left")
             .groupBy(F.col("id").alias("known_id"))
             .agg(F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                  F.min(F.coalesce("root", "rep")).alias("component")))
    component = F.coalesce("component", "id")
    return (rows.select("id").join(known, F.col("id") == F.col("known_id"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
