"""Shows how document filters overlap: what each removes in every order.

Every filter keeps, for each part of the corpus (a source), a sorted list of
the ids that fail it, cut into ranges of ids.  What a filter removes after
others is the difference between its list and the union of theirs.  The lists
of a range are merged by galloping: the ids of the shorter list are searched
in the longer one, each search going on from the last hit.  Only sizes leave a
range, so neither the number of orders nor the documents' texts matter then.

Five filters are audited; a document fails

A  with fewer than 200 words,
B  if under half of its words are distinct,
C  if over 2% of its characters are capital letters A-Z,
D  if it holds any of #$%&*|
E  if its text is that of a document with a smaller id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imobi.llm.tables import stored
from imobi.llm.text_arrays import text_bytes, text_slices, word_hashes, word_spans

FILTERS = "ABCDE"
MIN_WORDS = 200
RANGE_ROWS = 1 << 16
SYMBOLS = b"#$%&*|"

# What a row says about its id: the failed filters A-D, and further marks.
_DOCUMENT, _FIRST, _GOOD, _TOXIC = 16, 32, 64, 128


def _counts(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.searchsorted(np.flatnonzero(found), offsets))


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters A-D that each text fails, as bits, and a digest of the text."""
    for batch in batches:
        for lo, hi in text_slices(batch.column("text")):
            raw, offsets = text_bytes(batch.column("text").slice(lo, hi - lo))
            begins, ends, owner = word_spans(raw, offsets)
            words = word_hashes(raw, begins, ends, with_case=True)
            first = np.searchsorted(owner, np.arange(hi - lo + 1))
            n_words = np.diff(first)
            distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
            characters = _counts((raw & 0xC0) != 0x80, offsets)
            capitals = _counts((raw >= 65) & (raw <= 90), offsets)
            symbols = _counts(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)), offsets)
            marks = (_DOCUMENT + (n_words < MIN_WORDS) + 2 * (100 * distinct < 50 * n_words)
                     + 4 * (100 * capitals > 2 * characters) + 8 * (symbols > 0))
            digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch([batch.column("id").slice(lo, hi - lo), batch.column("part").slice(lo, hi - lo),
                                   pa.array(marks.astype(np.int32)), pa.array(digests, pa.binary())],
                                  ["id", "part", "marks", "digest"])


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in the longer of two sorted lists of the ids that both hold."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(long, short)
    at = at[at < len(long)]
    return at[long[at] == short[:len(at)]]


def without(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ids of sorted list ``a`` that ``b`` does not hold."""
    if len(a) > len(b):
        return np.delete(a, common(a, b))
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return a[b[at] != a] if len(b) else a


def union(lists: list[np.ndarray]) -> np.ndarray:
    """All ids of the sorted lists, once each: the shorter ones are merged into the longest."""
    merged, *others = sorted(lists, key=len, reverse=True)
    for ids in others:
        new = without(ids, merged)
        merged = np.insert(merged, np.searchsorted(merged, new), new)
    return merged


_LISTS = ["documents", *FILTERS, "good", "toxic"]


def _range_lists(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The sorted lists of each part, from rows in order of id."""
    ids, marks = rows.column("id").to_numpy(), rows.column("marks").to_numpy()
    firsts, good, toxic = (np.unique(ids[(marks & mark) > 0]) for mark in (_FIRST, _GOOD, _TOXIC))
    is_document = (marks & _DOCUMENT) > 0
    ids, marks = ids[is_document], marks[is_document]
    parts = rows.column("part").combine_chunks().filter(pa.array(is_document)).dictionary_encode()
    codes = parts.indices.to_numpy()
    in_order = np.argsort(codes, kind="stable")
    edges = np.searchsorted(codes[in_order], np.arange(len(parts.dictionary) + 1))
    for part, a, b in zip(parts.dictionary.to_pylist(), edges[:-1], edges[1:]):
        own, own_marks = ids[in_order[a:b]], marks[in_order[a:b]]
        documents = np.unique(own)
        lists = [documents, *[np.unique(own[(own_marks & bit) > 0]) for bit in (1, 2, 4, 8)], without(documents, firsts)]
        lists += [without(documents, without(documents, marked)) for marked in (good, toxic)]
        yield pa.record_batch([pa.array([part]), *[pa.array([ids], pa.list_(pa.int64())) for ids in lists]], ["part", *_LISTS])


def _posting_lists(range_rows: int):
    """Cuts rows in order of id into ranges; no id lies in two of them."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= range_rows:
                rows = pa.Table.from_batches(held)
                ids = rows.column("id").to_numpy()
                upto = int(np.searchsorted(ids, ids[-1]))
                if upto:
                    yield from _range_lists(rows.slice(0, upto))
                held = rows.slice(upto).to_batches()
        if held:
            yield from _range_lists(pa.Table.from_batches(held))

    return lists


def failing_ids(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                part_col: str = "source", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Sorted id lists of every part and range of ids.

    One row per part and range, with columns part, documents (all ids), A to E
    (failing ids), good and toxic (ids that ``labels`` gives quality 1 or toxic
    1).  A null part is the empty one, a null text the empty text.  Rows without
    an id are left out.  Rows that share an id are one document; it fails A-D if
    any of them does, and E if all do.
    """
    texts = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.col(text_col).cast("string").alias("text")).filter("id is not null"))
    failed = stored(texts.mapInArrow(_failures, "id bigint, part string, marks int, digest binary"), "filter-failures")
    firsts = failed.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit("").alias("part"), F.lit(_FIRST).alias("marks"))
    marks = F.when(F.col("quality") == 1, _GOOD).otherwise(0) + F.when(F.col("toxic") == 1, _TOXIC).otherwise(0)
    labelled = (labels.select(F.col("doc_id").cast("bigint").alias("id"), F.lit("").alias("part"), marks.alias("marks"))
                .filter("id is not null and marks > 0"))
    rows = failed.drop("digest").unionByName(firsts).unionByName(labelled)
    schema = "part string, " + ", ".join(f"{name} array<bigint>" for name in _LISTS)
    return rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_posting_lists(range_rows), schema)


_SIZES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every filter and set of filters applied before it: what it removes."""
    everything = (1 << len(FILTERS)) - 1
    for batch in batches:
        columns = {name: batch.column(name) for name in _LISTS}
        for at, part in enumerate(batch.column("part").to_pylist()):
            documents, *failing, good, toxic = (pc.list_flatten(columns[name].slice(at, 1)).to_numpy() for name in _LISTS)
            unions = {chosen: union([documents[:0], *[ids for k, ids in enumerate(failing) if chosen >> k & 1]])
                      for chosen in range(everything + 1)}
            rows = []
            for k, ids in enumerate(failing):
                alone = len(without(ids, unions[everything - (1 << k)]))
                for before in range(everything + 1):
                    if not before >> k & 1:
                        removed = without(ids, unions[before])
                        rows.append((part, before, FILTERS[k], len(documents) - len(unions[before | 1 << k]), len(removed),
                                     len(ids) - len(removed), alone, len(common(removed, good)), len(common(removed, toxic))))
            yield pa.record_batch([pa.array(column) for column in zip(*rows)], ["part", "before", "filter", *_SIZES])


def filter_interactions(lists: DataFrame) -> DataFrame:
    """What every filter does in every order of the filters, from the lists of
    :func:`failing_ids`.

    One row per part, filter_order and step (from 1): the documents kept after
    the step, removed by it, redundant (they fail its filter but were removed
    earlier), unique_fails (they fail no other filter), good_lost, toxic_lost
    and shapley, what its filter removes summed over all orders.  No documents
    give no rows.
    """
    schema = "part string, before bigint, filter string, " + ", ".join(f"{name} bigint" for name in _SIZES)
    sums = (lists.mapInArrow(_overlaps, schema).groupBy("part", "before", "filter")
            .agg(*[F.sum(name).alias(name) for name in _SIZES]))
    n = len(FILTERS)
    orders = [("".join(order), step + 1, sum(1 << FILTERS.index(x) for x in order[:step]), order[step])
              for order in permutations(FILTERS) for step in range(n)]
    steps = lists.sparkSession.createDataFrame(orders, "filter_order string, step int, before bigint, filter string")
    # A set of filters comes first in as many orders as it and the rest can be arranged.
    arranged = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before") + 1)
    shapley = F.sum(F.col("removed") * arranged).over(Window.partitionBy("part", "filter"))
    return (sums.withColumn("shapley", shapley).join(F.broadcast(steps), ["before", "filter"])
            .select("part", "filter_order", "step", *_SIZES, "shapley"))
