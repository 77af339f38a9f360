"""Packs documents into training sequences of a fixed number of tokens.

A document is cut into whole windows and a rest shorter than a window.  Only
the number of rests of each length matters for packing them, and there are
fewer lengths than tokens in a window.  The driver therefore plans on that
histogram: it lists combinations of two to four lengths that fill a window,
finds how often to repeat each by non-negative least squares, rounds down, and
packs what remains greedily, longest first; rests of more than half a window
that remain are cut in half a window and a tail for that.  The plan's size
depends on the window, not on the documents.  Each rest finds its sequence from
its rank among the rests of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from imobi.llm.tables import stored
from imobi.llm.text_arrays import text_slices
from imobi.operators.joins import join_small_side

WINDOW_TOKENS = 1024
END_ID = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_TEXT = {"<|endoftext|>": 50256}
# The vocabulary's own rule for splitting a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE encoder whose ranks lie in ``folder``."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


@lru_cache(maxsize=1)
def _patient_encoder(folder: str) -> Tokenizer:
    """The same vocabulary for texts with very long white space, which overflow the faster encoder's stack."""
    return Tokenizer.from_file(os.path.join(folder, VOCABULARY_FILE))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a text of any kind and length, without a closing one."""
    try:
        return encoder(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_encoder(folder).encode(text, add_special_tokens=False).ids, np.uint32)


def _cutter(folder: str, window: int):
    """Cuts the token ids of each text into windows and a numbered rest."""
    names = ["id", "start", "length", "doc_tokens", "part", "nth", "ids"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                rows: list[tuple] = []
                for key, text in zip(batch.column("id").slice(lo, hi - lo).to_pylist(),
                                     batch.column("text").slice(lo, hi - lo).to_pylist()):
                    ids = np.append(token_ids(text or "", folder), END_ID).astype("<u4")
                    for start in range(0, len(ids), window):
                        own = ids[start:start + window].tobytes()
                        n = len(own) // 4
                        rows.append((key, start, n, len(ids), part, int(seen[n]), own))
                        seen[n] += 1
                yield pa.record_batch([pa.array(column) for column in zip(*rows)], names)

    return pieces


def combinations(window: int) -> np.ndarray:
    """Rows of up to four lengths, zero-filled, that add up to the window."""
    found = {(a, window - a, 0, 0) for a in range(1, window // 2 + 1)}
    for a in range(1, window):
        for b in range(1, window - a, max(1, (window - a) // 16)):
            c = window - a - b
            found.add(tuple(sorted((a, b, c, 0), reverse=True)))
            found.add(tuple(sorted((a, b, c // 2, c - c // 2), reverse=True)))
    return np.array(sorted(tuple(sorted(x, reverse=True)) for x in found))


def repeat_counts(combos: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination so that
    their lengths add up to ``counts``, by accelerated projected gradients."""
    used = combos > 0
    size = len(counts)

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos[used], np.broadcast_to(x[:, None], combos.shape)[used], size)

    x = ahead = np.zeros(len(combos))
    norm = np.ones(size)
    for _ in range(20):  # the largest eigenvalue bounds the step
        norm = lengths((norm[combos] * used).sum(axis=1))
        step = np.linalg.norm(norm)
        norm /= step
    for t in range(rounds):
        gap = counts - lengths(ahead)
        new = np.maximum(0, ahead + (gap[combos] * used).sum(axis=1) / step)
        ahead, x = new + t / (t + 3) * (new - x), new
    return x


class PackingPlan:
    """Places for rests, given how many there are of each length.

    ``first[n]`` and ``last[n]`` hold, for rests of length n before and after
    the cut in halves, runs of ranks: where a run begins, the sequence of its
    first rest and the offset there; the next rest goes to the next sequence.
    """

    def __init__(self, counts: np.ndarray):
        self.window, self.half = len(counts) - 1, (len(counts) - 1) // 2
        self.sequences = 0
        self.placed = np.zeros(self.window + 1, np.int64)
        self.first = self._empty()
        left = counts.astype(np.int64).copy()
        combos = combinations(self.window)
        combos = combos[((left[combos] > 0) | (combos == 0)).all(axis=1)]
        if len(combos):
            repeats = repeat_counts(combos, left.astype(float)).astype(np.int64)
            for at in np.argsort(-repeats, kind="stable"):
                if not repeats[at]:
                    break
                self._place(combos[at][combos[at] > 0], int(repeats[at]), left, self.first)

        self.whole = self.placed.copy()
        self.heads = np.zeros(self.window + 1, np.int64)
        cut = np.arange(self.half + 1, self.window)
        self.heads[cut] = left[self.half] + np.cumsum(left[cut]) - left[cut]
        self.tails = np.zeros(self.window + 1, np.int64)
        self.tails[cut] = left[cut - self.half]
        left[self.half] += left[cut].sum()
        left[cut - self.half] += left[cut]
        left[cut] = 0
        self.placed[:] = 0
        self.last = self._empty()
        while left[1:self.window].any():
            fill, room, free = [], self.window, left.copy()
            while room and free[1:room + 1].any():
                longest = int(np.flatnonzero(free[1:room + 1])[-1]) + 1
                fill.append(longest)
                free[longest] -= 1
                room -= longest
            self._place(np.array(fill), int(left.max()), left, self.last)

    def _empty(self) -> list[list[tuple[int, int, int]]]:
        return [[] for _ in range(self.window + 1)]

    def _place(self, lengths: np.ndarray, repeats: int, left: np.ndarray, runs: list) -> None:
        kinds, often = np.unique(lengths, return_counts=True)
        repeats = min(repeats, int((left[kinds] // often).min()))
        if not repeats:
            return
        offset = 0
        for n in map(int, lengths):
            runs[n].append((int(self.placed[n]), self.sequences, offset))
            self.placed[n] += repeats
            offset += n
        left[kinds] -= often * repeats
        self.sequences += repeats

    @staticmethod
    def _find(runs: list[tuple[int, int, int]], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins, sequences, offsets = np.array(runs, np.int64).T
        at = np.searchsorted(begins, ranks, "right") - 1
        return sequences[at] + ranks - begins[at], offsets[at]

    def places(self, length: int, ranks: np.ndarray) -> list[tuple[np.ndarray, int, int, np.ndarray, np.ndarray]]:
        """For rests of one length: which of them, the begin and length of the
        piece, and its sequence and offset."""
        whole = ranks < self.whole[length]
        found = []
        if whole.any():
            found.append((whole, 0, length, *self._find(self.first[length], ranks[whole])))
        if not whole.all():
            nth = ranks[~whole] - self.whole[length]
            if length <= self.half:
                found.append((~whole, 0, length, *self._find(self.last[length], nth)))
            else:
                found.append((~whole, 0, self.half, *self._find(self.last[self.half], nth + self.heads[length])))
                found.append((~whole, self.half, length - self.half,
                              *self._find(self.last[length - self.half], nth + self.tails[length])))
        return found


def _placer(plan: PackingPlan):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            for n in np.unique(lengths):
                own = np.flatnonzero(lengths == n)
                for which, begin, size, sequence, offset in plan.places(int(n), ranks[own]):
                    rows = batch.take(pa.array(own[which]))
                    ids = [x[4 * begin:4 * (begin + size)] for x in rows.column("ids").to_pylist()]
                    columns = {"id": rows.column("id"), "start": pa.array(rows.column("start").to_numpy() + begin),
                               "length": pa.array(np.full(len(rows), size)), "doc_tokens": rows.column("doc_tokens"),
                               "sequence_id": pa.array(sequence), "offset": pa.array(offset), "ids": pa.array(ids, pa.binary())}
                    yield pa.record_batch(columns)

    return place


def packed_pieces(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW_TOKENS) -> DataFrame:
    """Cuts and packs the token ids of all documents.

    One row per piece: the document's id, start (its ids before the piece),
    length, ids_crc32, doc_tokens (with the end id that closes each document),
    sequence_id, offset in the sequence and ids (little-endian unsigned 32-bit).  A null text is an empty one and gives one
    piece with the end id.  Rows without an id are packed too, and repeated rows
    as often as they occur.
    Other columns are ignored.
    """
    kept = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(kept.mapInArrow(_cutter(tokenizer_dir, window), "id bigint, start bigint, length bigint, doc_tokens bigint,"
                                                                    "part bigint, nth bigint, ids binary"), "token-pieces")

    # Rank of a rest among all of its length: those of earlier tasks, then its
    # number within the task that cut it.
    parts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "token-counts")
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = np.zeros(window + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one per token of a window
        counts[row.length] = row.n
    full = int(counts[window])
    counts[window] = 0
    plan = PackingPlan(counts)

    ranked = (join_small_side(pieces, parts.select("length", "part", earlier.alias("earlier")), ["length", "part"])
              .withColumn("rank", F.col("earlier") + F.col("nth")).drop("earlier", "nth", "part"))
    out = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    whole = (ranked.filter(F.col("length") == window).withColumn("ids_crc32", F.crc32("ids"))
             .withColumns({"sequence_id": F.col("rank"), "offset": F.lit(0).cast("bigint")}).select(out))
    rests = (ranked.filter(F.col("length") < window)
             .mapInArrow(_placer(plan), "id bigint, start bigint, length bigint, doc_tokens bigint,"
                                        "sequence_id bigint, offset bigint, ids binary")
             .withColumns({"sequence_id": F.col("sequence_id") + full, "ids_crc32": F.crc32("ids")}).select(out))
    return whole.unionByName(rests).withColumnRenamed("id", id_col)
