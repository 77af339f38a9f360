"""Removes every string of 50 bytes that already stands in an earlier document.

Matches are exact, begin at any byte and never cross documents.  They are found
with sparse suffix arrays.  Every string of 50 bytes has an anchor: the one of
its 16-byte strings whose hash is smallest.  Equal strings have equal anchors,
so a text is cut into overlapping pieces, one for each anchor with all strings
that it serves, and pieces are dealt out by a hash of the anchor.

A task takes the pieces of its anchors in batches of ascending document id and
keeps an index of those before: a family of levels, each a suffix array of its
pieces, sorted by the text from the anchor on.  A new batch is sorted likewise
and merge-scanned with every level and with itself.  Where anchors agree, the
strings around them are sorted too, and equal neighbours are matches.  The batch
then becomes a level, and levels of about equal size are merged, so that
their number stays logarithmic.  A level holds a piece once, however many
documents share it, so memory follows distinct text, not copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imobi.llm.text_arrays import mixed, text_bytes, text_slices

MATCH = 50
ANCHOR = 16
STRINGS = MATCH - ANCHOR + 1  # at most so many strings share an anchor
PIECE = MATCH + STRINGS - 1
BLOCK = 1 << 20  # strings looked at together
PACKED_BYTES = 48 << 20  # text of pieces that a task packs together
TASK_BYTES = 12 << 20  # document text that one task's pieces stand for
MAX_TASKS = 50_000
COMPARED = 20_000  # pieces whose strings are sorted together, or one anchor's
BATCHES = 8
BATCH_BYTES = 32 << 30

_RANDOM = np.random.default_rng(50)
_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


def _records(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each place on, as comparable records."""
    views = np.ndarray((max(0, data.size - size + 1),), f"S{size}", data, strides=(1,))
    return views[at]


def _pieces(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, length, place of the anchor and hash of the anchor of every piece."""
    if len(raw) < MATCH:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    hashes, size = _CODES[raw], 1
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + hashes[size:]
        size *= 2
    hashes = mixed(hashes)
    # The smallest hash of each string, the first one if several are equal.
    least, width = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= STRINGS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(raw) - MATCH + 1], least[STRINGS - width:])
    anchor = (least & _PLACE).astype(np.int64)
    for begin, end in zip(offsets[:-1], offsets[1:]):  # strings that reach into the next text
        anchor[max(begin, end - MATCH + 1):end] = -1
    new = np.ones(len(anchor) + 1, bool)
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:-1])
    edges = np.flatnonzero(new)
    begins, ends = edges[:-1], edges[1:]
    inside = anchor[begins] >= 0
    begins, ends = begins[inside], ends[inside]
    return begins, ends - begins + MATCH - 1, anchor[begins] - begins, hashes[anchor[begins]]


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes and offsets of texts, the first text's row and how many of its bytes
    came before: long texts come in blocks that overlap by all but one byte of a match."""
    for lo, hi in text_slices(texts, BLOCK):
        raw, offsets = text_bytes(texts.slice(lo, hi - lo))
        for begin in range(0, max(1, len(raw) - MATCH + 1), BLOCK) if hi - lo == 1 else [0]:
            part = raw[begin:begin + BLOCK + MATCH - 1] if hi - lo == 1 else raw
            yield part, offsets if hi - lo > 1 else np.array([0, len(part)]), lo, begin


class _Packer:
    """Packs pieces by task and batch, compressed, each once per document."""

    def __init__(self, tasks: int, bounds: list[int]):
        self.tasks, self.bounds, self.held, self.size = tasks, bounds, [], 0

    def add(self, ids: np.ndarray, tags: np.ndarray, raw: np.ndarray, offsets: np.ndarray, before: int) -> None:
        begins, sizes, places, hashes = _pieces(raw, offsets)
        if not len(begins):
            return
        owner = np.searchsorted(offsets, begins, "right") - 1
        text = _records(np.concatenate([raw, np.zeros(PIECE, np.uint8)]), begins, PIECE).view(np.uint8).reshape(-1, PIECE)
        text[np.arange(PIECE) >= sizes[:, None]] = 0
        digest = (text.view(np.uint32).astype(np.uint64) * _CODES[:PIECE // 4]).sum(axis=1)
        digest = mixed(digest + (ids * 31 + tags)[owner].astype(np.uint64) * np.uint64(_FACTOR) + sizes.astype(np.uint64))
        batch = np.searchsorted(self.bounds, ids, "left")[owner]
        self.held.append((hashes % np.uint64(self.tasks), batch, digest, ids[owner], tags[owner].astype(np.uint16),
                          begins - offsets[owner] + before, sizes.astype(np.uint8), places.astype(np.uint8), text))
        self.size += text.size

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        tasks, batch, digest, ids, tags, at, sizes, places, text = (np.concatenate(column) for column in zip(*self.held))
        self.held, self.size = [], 0
        # Text that repeats itself has equal pieces: one is enough, with all its places.
        order = np.lexsort((at, digest, batch, tasks))
        new = np.ones(len(order), bool)
        new[1:] = digest[order[1:]] != digest[order[:-1]]
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(order)))
        key = (tasks * np.uint64(len(self.bounds) + 1) + batch.astype(np.uint64))[order[first]]
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        codec, out = pa.Codec("zstd", compression_level=6), []
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            own = order[first[lo:hi]]
            own_times = times[lo:hi]
            by_document = np.lexsort((at[own], ids[own]))
            own, own_times = own[by_document], own_times[by_document]
            begin = first[lo:hi][by_document]
            every = order[np.repeat(begin, own_times) + np.arange(own_times.sum()) - np.repeat(np.cumsum(own_times) - own_times, own_times)]
            size = sizes[own]
            data = b"".join(x.tobytes() for x in (
                np.diff(ids[own], prepend=0), tags[own], own_times.astype(np.uint32), at[every].astype(np.uint32),
                size, places[own], text[own][np.arange(PIECE) < size[:, None]]))
            out.append((int(tasks[own[0]]), int(batch[own[0]]), len(own), len(every), len(data), codec.compress(data, asbytes=True)))
        yield pa.record_batch([pa.array(column) for column in zip(*out)], ["task", "batch", "n", "places", "size", "data"])


def _packed_pieces(tasks: int, bounds: list[int]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(tasks, bounds)
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            for raw, offsets, row, before in _blocks(batch.column("text")):
                packer.add(ids[row:row + len(offsets) - 1], tags[row:row + len(offsets) - 1], raw, offsets, before)
                if packer.size >= PACKED_BYTES:
                    yield from packer.rows()
        yield from packer.rows()

    return pack


class _Pieces:
    """Pieces of a batch: ids, tags, how often each stands in its document and where, and text."""

    def __init__(self, rows: list[dict]):
        columns = []
        for row in rows:
            data = np.frombuffer(pa.Codec("zstd").decompress(row["data"], row["size"], asbytes=True), np.uint8)
            n, places, at, own = row["n"], row["places"], 0, []
            for count, kind in ((n, np.int64), (n, np.uint16), (n, np.uint32), (places, np.uint32), (n, np.uint8), (n, np.uint8)):
                own.append(np.frombuffer(data[at:at + count * np.dtype(kind).itemsize].tobytes(), kind))
                at += own[-1].nbytes
            own[0] = np.cumsum(own[0])
            columns.append([*own, data[at:]])
        self.ids, self.tags, self.times, self.at, self.sizes, self.places, flat = (np.concatenate(c) for c in zip(*columns))
        # The length comes first, so records of different length differ.
        self.text = np.zeros((len(self.ids), PIECE + 1), np.uint8)
        self.text[:, 0] = self.sizes
        self.text[:, 1:][np.arange(PIECE) < self.sizes[:, None]] = flat
        self.anchors = _anchors(self.text, self.places)


def _anchors(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    return _records(text.reshape(-1), np.arange(len(text)) * text.shape[1] + 1 + places, ANCHOR)


def _whole(text: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(text).view(f"S{PIECE + 1}").ravel()


def _least(records: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts records.  Returns one place of each distinct record, its smallest id, and
    for every record the number of its distinct one."""
    by_id = np.argsort(ids, kind="stable")
    order = by_id[np.argsort(records[by_id], kind="stable")]
    found = records[order]
    new = np.ones(len(order), bool)
    new[1:] = found[1:] != found[:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], ids[order[new]], number


class SuffixLevels:
    """Suffix arrays of the pieces seen so far, each at least twice as long as the next."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # anchors in order, text, anchor places

    def matches(self, new: _Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of ``new`` with strings that a document of smaller id holds, in
        the levels or in ``new``, and those strings as bits.  Adds ``new`` to the levels."""
        order = np.argsort(new.anchors, kind="stable")
        anchors = new.anchors[order]
        runs = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        ids = new.ids[order]
        shared = np.minimum.reduceat(ids, runs) < np.maximum.reduceat(ids, runs)
        known, places = [], []
        for level_anchors, text, level_places in self.levels:  # merge-scan
            begin, end = (np.searchsorted(level_anchors, anchors[runs], side) for side in ("left", "right"))
            shared |= end > begin
            sizes = end - begin
            rows = np.repeat(begin, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            known.append(text[rows])
            places.append(level_places[rows])
        asked = np.zeros(len(order), bool)
        asked[order] = np.repeat(shared, np.diff(np.append(runs, len(order))))
        alone, asked = np.flatnonzero(~asked), np.flatnonzero(asked)

        text = np.concatenate([new.text[asked], *known])
        owners = np.concatenate([new.ids[asked], np.full(len(text) - len(asked), np.iinfo(np.int64).min)])
        distinct, least, number = _least(_whole(text), owners)
        # Only pieces that differ around an equal anchor need a look at their strings.
        places = np.concatenate([new.places[asked], *places])[distinct]
        _, same_anchor, rivals = np.unique(_anchors(text[distinct], places), return_inverse=True, return_counts=True)
        holder = np.repeat(least[:, None], STRINGS, axis=1)
        several = np.argsort(same_anchor, kind="stable")
        several = several[rivals[same_anchor[several]] > 1]
        group = same_anchor[several]
        block = np.searchsorted(group, group) // COMPARED  # an anchor's pieces stay together
        for rows in np.split(several, np.flatnonzero(np.diff(block)) + 1):
            self._compare(text[distinct[rows]], least[rows], holder, rows)
        inside = np.arange(STRINGS) < new.text[asked, :1].astype(np.int64) - MATCH + 1
        found = inside & (holder[number[:len(asked)]] < new.ids[asked, None])
        bits = (found * (1 << np.arange(STRINGS))).sum(axis=1)

        fresh = distinct[(distinct < len(asked)) & (least > np.iinfo(np.int64).min)]
        self._add(np.concatenate([alone, asked[fresh]]), new)
        return asked[bits > 0], bits[bits > 0]

    @staticmethod
    def _compare(text: np.ndarray, ids: np.ndarray, holder: np.ndarray, rows: np.ndarray) -> None:
        """Sorts all strings of the pieces and notes the smallest id that holds each."""
        piece, string = np.nonzero(np.arange(STRINGS) < text[:, :1].astype(np.int64) - MATCH + 1)
        _, first, same = _least(_records(text.reshape(-1), piece * (PIECE + 1) + 1 + string, MATCH), ids[piece])
        holder[rows[piece], string] = first[same]

    def _add(self, rows: np.ndarray, new: _Pieces) -> None:
        order = rows[np.argsort(new.anchors[rows], kind="stable")]
        level = new.anchors[order], new.text[order], new.places[order]
        while self.levels and len(self.levels[-1][0]) < 2 * len(level[0]):
            both = [np.concatenate(columns) for columns in zip(self.levels.pop(), level)]
            order = np.argsort(both[0], kind="stable")  # merges two sorted runs
            level = tuple(column[order] for column in both)
        self.levels.append(level)


def _row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, own in groupby(rows, key=lambda row: (row["task"], row["batch"])):
        yield key, list(own)


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where strings lie that earlier documents hold: the begin of a piece and its strings as bits."""
    task, levels = None, SuffixLevels()
    for key, rows in _row_groups(batches):
        if key[0] != task:
            task, levels = key[0], SuffixLevels()
        new = _Pieces(rows)
        found, bits = levels.matches(new)
        times = new.times[found].astype(np.int64)
        begin = (np.cumsum(new.times, dtype=np.int64) - new.times)[found]
        at = new.at[np.repeat(begin, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
        place = np.repeat(new.tags[found].astype(np.int64), times) << 32 | at
        yield pa.record_batch([pa.array(np.repeat(new.ids[found], times)), pa.array(place), pa.array(np.repeat(bits, times))],
                              ["id", "place", "strings"])


def _spans(tag: int, places: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Begin and end of every run of bytes that matches cover."""
    own = places >> 32 == tag  # others belong to another row of the same id
    piece, string = np.nonzero(strings[own, None] >> np.arange(STRINGS) & 1)
    begins = np.unique((places[own] & 0xFFFFFFFF)[piece] + string)
    apart = np.flatnonzero(begins[1:] > begins[:-1] + MATCH)
    first, last = (np.append(0, apart + 1), np.append(apart, len(begins) - 1)) if len(begins) else (apart, apart)
    return np.stack([begins[first], begins[last] + MATCH], axis=1)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", compression_level=1)
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).fill_null(b"")
        yield pa.record_batch([batch.column("id"), batch.column("tag"), pc.binary_length(texts).cast(pa.int64()),
                               pa.array([codec.compress(text.as_buffer(), asbytes=True) for text in texts], pa.binary())],
                              ["id", "tag", "size", "data"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec, kind = pa.Codec("zstd"), pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = batch.column("found")
        rows = np.concatenate([[0], np.cumsum(pc.list_value_length(found).fill_null(0).to_numpy(zero_copy_only=False))])
        places, strings = (column.to_numpy(zero_copy_only=False) for column in pc.list_flatten(found).flatten())
        spans, kept = [], []
        for at, (size, tag, data) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("size", "tag", "data")])):
            text, own = codec.decompress(data, size, asbytes=True), slice(rows[at], rows[at + 1])
            edges = _spans(tag, places[own], strings[own]).tolist() if rows[at] < rows[at + 1] else []
            kept.append(b"".join(text[a:b] for (_, a), (b, _) in zip([(0, 0), *edges], [*edges, (size, size)])))
            spans.append([{"begin": a, "end": b} for a, b in edges])
        yield pa.record_batch([batch.column("id"), pa.array(spans, kind), pa.array(kept, pa.binary())], ["id", "spans", "kept"])


def without_shared_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text without the bytes of each 50-byte string that
    also starts in a document of smaller id.

    One row per document: the id, spans (begin and end of every removed run of
    bytes) and kept (the remaining bytes; a cut may fall inside a character).
    A null text is an empty one.  Rows that share an id don't match each other,
    and rows without an id match nothing.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("tag", F.coalesce(F.xxhash64("text").bitwiseAND(0xFFFF), F.lit(0).cast("bigint")))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = min(MAX_TASKS, ceil(size / TASK_BYTES) or 1)
    batches = max(BATCHES, ceil(size / BATCH_BYTES))
    bounds = sorted({int(x) for x in texts.select(F.col("id").cast("double")).approxQuantile(
        "id", [i / batches for i in range(1, batches)], 0.2 / batches)})
    found = (texts.filter(F.col("id").isNotNull() & (F.octet_length("text") >= MATCH))
             .mapInArrow(_packed_pieces(tasks, bounds), "task bigint, batch bigint, n bigint, places bigint, size bigint, data binary")
             .repartitionById(tasks, F.col("task").cast("int")).sortWithinPartitions("task", "batch")
             .mapInArrow(_matches, "id bigint, place bigint, strings bigint")
             .groupBy("id").agg(F.collect_list(F.struct("place", "strings")).alias("found")))
    packed = texts.mapInArrow(_compressed, "id bigint, tag bigint, size bigint, data binary")
    return (packed.join(found, "id", "left")
            .mapInArrow(_kept, "id bigint, spans array<struct<begin: bigint, end: bigint>>, kept binary")
            .withColumnRenamed("id", id_col))
