"""Ranks how the sources of a language differ, and the terms that set each apart.

A source gives each term a share of its text.  How far the shares p and q of a
term in two texts lie apart, (p - q)^2 / q, depends on two counts only.  Terms
are therefore grouped into cells of equal counts, the formula is evaluated once
per cell, and cells are ranked by how many terms stand before them.  Terms are
looked up only for the cells that reach the report.

Shares are whole billionths and all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imobi.llm.tables import stored
from imobi.llm.text_arrays import mixed, text_bytes, text_slices, word_hashes, word_spans
from imobi.operators.joins import join_small_side

MIN_DOCUMENTS = 3
TOP_TERMS = 200
HELD_ROWS = 1_000_000  # terms counted in a task before they are passed on
EMIT_ROWS = 50_000

# Terms are runs of ASCII letters and of all characters beyond ASCII.
_BETWEEN = np.zeros(256, dtype=bool)
_BETWEEN[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_OWNER, _GROUP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run of them begins."""
    order = np.argsort(keys)
    found = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))


class _TermCounts:
    """Occurrences and documents of the terms of each source, added up in a task."""

    def __init__(self):
        self.groups: dict[tuple[str, str], int] = {}
        self.held: list[tuple] = []

    def add(self, langs: pa.Array, sources: pa.Array, texts: pa.Array) -> None:
        group = np.array([self.groups.setdefault(names, len(self.groups)) for names in zip(langs.to_pylist(), sources.to_pylist())])
        raw, offsets = text_bytes(texts)
        begins, ends, owner = word_spans(raw, offsets, _BETWEEN)
        if not len(begins):
            return
        terms = word_hashes(raw, begins, ends)
        order, runs = _grouped(mixed(terms + owner.astype(np.uint64) * _OWNER))
        one = order[runs]  # a row for each term of a document
        times = np.diff(np.append(runs, len(order)))
        keys = mixed(terms[one] + group[owner[one]].astype(np.uint64) * _GROUP)
        order, runs = _grouped(keys)
        first = order[runs]
        text = raw.tobytes().lower()  # only A-Z change
        names = pa.array([text[a:b] for a, b in zip(begins[one[first]], ends[one[first]])], pa.binary())
        self.held.append((keys[first], group[owner[one[first]]], np.add.reduceat(times[order], runs),
                          np.diff(np.append(runs, len(order))), names))

    def rows(self) -> int:
        return sum(len(keys) for keys, *_ in self.held)

    def combine(self) -> None:
        if len(self.held) > 1:
            keys, group, times, docs = (np.concatenate(column) for column in list(zip(*self.held))[:4])
            order, runs = _grouped(keys)
            first = order[runs]
            names = pa.concat_arrays([names for *_, names in self.held]).take(pa.array(first))
            self.held = [(keys[first], group[first], np.add.reduceat(times[order], runs), np.add.reduceat(docs[order], runs), names)]

    def batches(self) -> Iterator[pa.RecordBatch]:
        self.combine()
        langs, sources = (pa.array(names, pa.string()) for names in zip(*self.groups)) if self.groups else (None, None)
        for _, group, times, docs, names in self.held:
            for lo in range(0, len(group), EMIT_ROWS):
                part = slice(lo, lo + EMIT_ROWS)
                yield pa.record_batch([langs.take(pa.array(group[part])), sources.take(pa.array(group[part])),
                                       names[part].cast(pa.string()), pa.array(times[part]), pa.array(docs[part])],
                                      ["lang", "source", "term", "n", "docs"])
        self.held = []


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = _TermCounts()
    for batch in batches:
        for lo, hi in text_slices(batch.column("text")):
            counts.add(*[batch.column(c).slice(lo, hi - lo) for c in ("lang", "source", "text")])
            if counts.rows() > HELD_ROWS:
                counts.combine()
                if counts.rows() > HELD_ROWS // 2:
                    yield from counts.batches()
    yield from counts.batches()


def _share(count: str, size: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down."""
    return F.expr(f"1 + cast(1000000000 as decimal(10, 0)) * cast({count} + 1 as decimal(19, 0)) "
                  f"div cast({size} + {terms} as decimal(19, 0))")


def _apart(p: str, q: str) -> Column:
    """How far share ``p`` lies from ``q``, in terms of ``q``."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      top: int = TOP_TERMS) -> DataFrame:
    """How far each source lies from the others of its language, and its typical terms.

    Returns lang, source, part, item, value and rank.  In part ``pair``, item is
    another source of the language and value the sum over all terms of how far
    their shares lie apart, in the other's terms.  In part ``term``, item is a
    term that the source uses more than its language does; only the first
    ``top`` ranks are given.  Rank counts from 1 by falling value, ties in the
    order of UTF-8 bytes.  Terms count from three documents of the language on,
    without regard to the case of A-Z.  Nulls are empty texts; a language or
    source may be empty, and repeated rows count again.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term string, n bigint, docs bigint")
    # Dealt out by term once: both sums then find their rows in place.
    used = stored(counts.repartition("lang", "term").groupBy("lang", "source", "term")
                  .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"),
                                               F.collect_list(F.struct("source", "n")).alias("uses"))
                  .filter(F.col("docs") >= MIN_DOCUMENTS).drop("docs"), "term-counts")
    uses = used.select("lang", "term", "in_lang", F.explode("uses").alias("use")).select("lang", "term", "in_lang", "use.*")

    # One row per source, those without terms included.
    langs = used.groupBy("lang").agg(F.sum("in_lang").alias("lang_size"), F.count("*").alias("terms"))
    sizes = uses.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = stored(texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                     .fillna(0, ["size", "lang_size", "terms"]), "source-sizes")
    return _pairs(used, uses, sources).unionByName(_terms(uses, sources, top))


def _terms(uses: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    group = ["lang", "source"]
    cells = (join_small_side(uses.groupBy(*group, "n", "in_lang").agg(F.count("*").alias("members")), sources, group, materialize=False)
             .withColumns({"p": _share("n", "size", "terms"), "q": _share("in_lang", "lang_size", "terms")})
             .filter("p > q").select(*group, "n", "in_lang", "members", _apart("p", "q").alias("value")))
    cells = stored(cells, "term-cells")
    falling = Window.partitionBy(*group).orderBy(F.col("value").desc())
    # Each value has a member, so no more than the first ``top`` values can matter.
    values = (cells.groupBy(*group, "value").agg(F.sum("members").alias("members"))
              .withColumn("nth", F.row_number().over(falling)).filter(F.col("nth") <= top)
              .withColumn("before", F.sum("members").over(falling) - F.col("members")).filter(F.col("before") < top))
    least = values.groupBy(*group).agg(F.min("value").alias("least"))
    reported = join_small_side(cells, least, group).filter("value >= least").select(*group, "n", "in_lang", "value")
    in_order = Window.partitionBy(*group).orderBy(F.col("value").desc(), "term")
    return (join_small_side(uses, reported, [*group, "n", "in_lang"])
            .withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= top)
            .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def _pairs(used: DataFrame, uses: DataFrame, sources: DataFrame) -> DataFrame:
    """Cells of two sources hold the terms that occur a and b times in them.

    Terms of both are counted; how many only one of them has, or neither,
    follows from the terms of each and of the language.
    """
    pair = ["lang", "source", "item"]
    both = (used.select("lang", "uses", F.explode("uses").alias("x")).select("lang", "x.*", F.explode("uses").alias("y"))
            .select("lang", "source", F.col("n").alias("a"), F.col("y.source").alias("item"), F.col("y.n").alias("b"))
            .filter("source < item").groupBy(*pair, "a", "b").agg(F.count("*").alias("m")))
    others = sources.select("lang", F.col("source").alias("item"), F.col("size").alias("item_size"))
    pairs = stored(sources.join(others, "lang").filter("source < item"), "source-pairs")
    single = uses.groupBy("lang", "source", "n").agg(F.count("*").alias("m"))

    def cells(df: DataFrame, *signed: tuple[str, str, str]) -> DataFrame:
        found = F.array(*[F.struct(F.expr(a).cast("bigint").alias("a"), F.expr(b).cast("bigint").alias("b"),
                                   F.expr(m).alias("m")) for a, b, m in signed])
        return df.select(*pair, F.explode(found).alias("cell")).select(*pair, "cell.*")

    names = pairs.select(*pair)
    every = (cells(both, ("a", "b", "m"), ("a", "0", "-m"), ("0", "b", "-m"), ("0", "0", "m"))
             .unionByName(cells(single.join(names, ["lang", "source"]), ("n", "0", "m"), ("0", "0", "-m")))
             .unionByName(cells(single.withColumnRenamed("source", "item").join(names, ["lang", "item"]), ("0", "n", "m"), ("0", "0", "-m")))
             .unionByName(cells(pairs, ("0", "0", "terms")))
             .groupBy(*pair, "a", "b").agg(F.sum("m").alias("m")).filter("m > 0"))
    apart = (join_small_side(every, pairs, pair, materialize=False)
             .withColumns({"p": _share("a", "size", "terms"), "q": _share("b", "item_size", "terms")})
             .groupBy(*pair).agg(F.sum(_apart("p", "q") * F.col("m")).alias("there"), F.sum(_apart("q", "p") * F.col("m")).alias("back")))
    values = (names.join(apart, pair, "left").fillna(0, ["there", "back"])
              .select("lang", F.explode(F.array(F.struct("source", "item", F.col("there").alias("value")),
                                                F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))).alias("x"))
              .select("lang", "x.*"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return values.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
