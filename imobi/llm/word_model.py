"""Scores texts with a deleted-interpolation model of words and word pairs.

A word's probability after another mixes two maximum-likelihood estimates: the
pair's share of the first word's occurrences, and the word's share of all.  The
mixture weights depend on how often the first word was seen.  Expectation
maximisation learns them on one fold of the training documents with counts from
the others, rounded above 16; scores take exact counts of all.  All words never seen in training are one
further outcome, whose probability is learned from the same fold.

Counts are exact and cover every training document.  Documents are read in
blocks.  A block asks for each of its distinct words and pairs once, and the
questions are shared out by ranges of hashes, so neither a frequent word nor a
long vocabulary gathers in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imobi.llm.tables import stored
from imobi.llm.text_arrays import mixed, text_bytes, text_slices, word_hashes, word_spans

FOLDS = 5
TEST_FOLD, TUNE_FOLD = 1, 0
BLOCK_WORDS = 800_000
RANGE_BYTES = 16 << 20
END = np.uint64(2)  # stands for the end of a text among word hashes
WORDS, PAIRS = 0, 1
KEY_BYTES = (7, 5)  # of a hash within its range
EXACT_COUNTS, LEVELS_PER_DOUBLING = 16, 8
LEVEL_BITS = 9

_AFTER = np.uint64(0xA24BAED4963EE407)


def fold(key: object) -> int:
    """The fold of a document: crc32 of its id as text, modulo five."""
    return zlib.crc32(("" if key is None else str(key)).encode()) % FOLDS


def packed(values: np.ndarray, width: int) -> bytes:
    """The low bytes of whole numbers, place by place, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    full = np.zeros((len(data) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return full.view("<u8").ravel()


def levels(counts: np.ndarray) -> np.ndarray:
    """Counts as small numbers: exact up to 16, then eight for each doubling."""
    high = np.rint(LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, EXACT_COUNTS) / EXACT_COUNTS)).astype(np.int64)
    return np.where(counts < EXACT_COUNTS, counts, EXACT_COUNTS + high)


def level_counts(level: np.ndarray) -> np.ndarray:
    return np.where(level < EXACT_COUNTS, level, EXACT_COUNTS * 2.0 ** ((level - EXACT_COUNTS) / LEVELS_PER_DOUBLING))


def coded(counts: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct counts, and the number of each count among them."""
    known, nth = np.unique(counts, return_inverse=True)
    return packed(known, 6), packed(nth, 4)


def decoded(known: bytes, nth: bytes) -> np.ndarray:
    return unpacked(known, 6).astype(np.int64)[unpacked(nth, 4)]


def evidence(context: np.ndarray, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """What the model knows of a word in its context, as one number: three
    rounded counts, so that few numbers sum up a corpus of any size."""
    return (levels(context) << 2 * LEVEL_BITS) | (levels(word) << LEVEL_BITS) | levels(pair)


class Interpolation:
    """Mixture weights of pair and word estimates by frequency of the context."""

    def __init__(self, seen: np.ndarray, amounts: np.ndarray, tokens: int):
        """``seen`` and ``amounts``: evidence of held-out words and its counts."""
        mask = (1 << LEVEL_BITS) - 1
        context, word, pair = (level_counts(x) for x in (seen >> 2 * LEVEL_BITS, (seen >> LEVEL_BITS) & mask, seen & mask))
        self.unseen = float(min(max((amounts[word == 0].sum() + 0.5) / (amounts.sum() + 1), 1e-6), 0.5))
        self.weights = np.full((1 << LEVEL_BITS, 2), 0.5)
        if len(seen):
            bucket, parts = self._parts(context, word, pair, tokens)
            for _ in range(50):
                share = parts * self.weights[bucket]
                share *= (amounts / share.sum(axis=1))[:, None]
                new = np.stack([np.bincount(bucket, share[:, k], 1 << LEVEL_BITS) for k in (0, 1)], axis=1) + 0.01
                self.weights = new / new.sum(axis=1, keepdims=True)
        self.weights[0] = 0, 1  # nothing is known to follow an unseen word

    def _parts(self, context: np.ndarray, word: np.ndarray, pair: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """The weights' row for each context, and both estimates of the word."""
        single = np.where(word > 0, (1 - self.unseen) * word / max(tokens, 1), self.unseen)
        after = np.minimum(pair / np.maximum(context, 1), 1)
        level = levels(context)
        bucket = np.where(level < EXACT_COUNTS, level, EXACT_COUNTS + (level - EXACT_COUNTS) // LEVELS_PER_DOUBLING).astype(np.int64)
        return bucket, np.stack([after, single], axis=1)

    def log10(self, context: np.ndarray, word: np.ndarray, pair: np.ndarray, tokens: int) -> np.ndarray:
        """Of words with these exact counts among ``tokens`` training tokens."""
        bucket, parts = self._parts(context, word, pair, tokens)
        return np.log10(np.maximum((parts * self.weights[bucket]).sum(axis=1), 1e-300))


def _pairs(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block the word before it, and its distinct pairs; an
    end stands before the first word of a text."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[0] = np.flatnonzero(keys == END)[0]
    return before, *np.unique(mixed(keys[before] * _AFTER + keys[words]), return_inverse=True)


_BINARY = pa.binary()
_BLOCK = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", _BINARY), ("words", _BINARY), ("keys", _BINARY)])
_QUESTION = pa.schema([("block", pa.int64()), ("kind", pa.int64()), ("part", pa.int64()), ("keys", _BINARY),
                       ("learned", _BINARY), ("tuned", _BINARY)])


def _block_row(number: int, pieces: list[tuple]) -> pa.RecordBatch:
    keys, words = np.unique(np.concatenate([p[2] for p in pieces]), return_inverse=True)
    order = np.argsort(-np.bincount(words), kind="stable")  # frequent words get small numbers
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return pa.RecordBatch.from_pylist([{
        "block": number, "ids": [x for p in pieces for x in p[0]], "sizes": packed(np.concatenate([p[1] for p in pieces]), 4),
        "words": packed(rank[words], 4), "keys": packed(keys[order], 8)}], _BLOCK)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers documents into blocks of numbered words."""
    number, pieces, held = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for lo, hi in text_slices(batch.column("text")):
            raw, offsets = text_bytes(batch.column("text").slice(lo, hi - lo))
            begins, ends, owner = word_spans(raw, offsets)
            stops = np.searchsorted(owner, np.arange(hi - lo), "right")
            hashes = np.insert(np.maximum(word_hashes(raw, begins, ends), END + np.uint64(1)), stops, END)
            pieces.append((batch.column("id").slice(lo, hi - lo).to_pylist(), np.bincount(owner, minlength=hi - lo) + 1, hashes))
            held += len(hashes)
            if held >= BLOCK_WORDS:
                yield _block_row(number, pieces)
                number, pieces, held = number + 1, [], 0
    if pieces:
        yield _block_row(number, pieces)


def _read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted word hashes, each token's number among them, and the size and fold
    of each document."""
    keys, rank = np.unique(unpacked(row["keys"], 8), return_inverse=True)
    folds = np.array([fold(x) for x in row["ids"]])
    return keys, rank[unpacked(row["words"], 4)], unpacked(row["sizes"], 4).astype(np.int64), folds


def _questions(range_bits: int):
    """A block's distinct words and pairs by range, with its training counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nth in range(len(batch)):
                row = batch.slice(nth, 1).to_pylist()[0]
                keys, words, sizes, folds = _read_block(row)
                folds = np.repeat(folds, sizes)
                _, pairs, paired = _pairs(keys, words)
                for kind, own, of in ((WORDS, keys, words), (PAIRS, pairs, paired)):
                    learned, tuned = (np.bincount(of[which], minlength=len(own))
                                      for which in ((folds != TUNE_FOLD) & (folds != TEST_FOLD), folds == TUNE_FOLD))
                    part = own >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(own), np.uint64)
                    inside = (own << np.uint64(range_bits)) >> np.uint64(8 * (8 - KEY_BYTES[kind]))
                    cuts = np.searchsorted(part, np.arange((1 << range_bits) + 1, dtype=np.uint64))
                    yield pa.RecordBatch.from_pylist([
                        {"block": row["block"], "kind": kind, "part": at, "keys": packed(inside[lo:hi], KEY_BYTES[kind]),
                         "learned": packed(learned[lo:hi], 4), "tuned": packed(tuned[lo:hi], 4)}
                        for at, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if hi > lo], _QUESTION)

    return ask


def _counted(table: pa.Table) -> pa.Table:
    """Answers each block's questions of one range with the counts of all blocks."""
    kind = table.column("kind")[0].as_py()
    keys = [unpacked(x, KEY_BYTES[kind]) for x in table.column("keys").to_pylist()]
    known, nth = np.unique(np.concatenate(keys), return_inverse=True)
    learned, tuned = (np.bincount(nth, np.concatenate([unpacked(x, 4) for x in table.column(c).to_pylist()]), len(known)).astype(np.int64)
                      for c in ("learned", "tuned"))
    asked = np.split(nth, np.cumsum([len(x) for x in keys])[:-1])
    once = lambda value: pa.array([int(value) * (kind == WORDS), *[0] * (len(keys) - 1)], pa.int64())
    return pa.table({"block": table.column("block"), "kind": table.column("kind"), "part": table.column("part"),
                     "learned": pa.array([packed(learned[x], 6) for x in asked], _BINARY),
                     "tuned": pa.array([packed(tuned[x], 6) for x in asked], _BINARY),
                     "n_learned": once(learned.sum()), "n_tuned": once(tuned.sum()), "distinct": once((learned + tuned > 0).sum())})


def _judge(tokens: int, distinct: int):
    """Base scores of a block's documents, and the evidence for each of their words."""

    def judge(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        answers = answers.sort_by([("kind", "ascending"), ("part", "ascending")])
        kinds = answers.column("kind").to_numpy()

        def counts(name: str, kind: int) -> np.ndarray:
            return np.concatenate([unpacked(x, 6) for x in answers.column(name).filter(pa.array(kinds == kind)).to_pylist()]).astype(np.int64)

        keys, words, sizes, folds = _read_block(row)
        before, _, paired = _pairs(keys, words)
        learned, pair = counts("learned", WORDS), counts("learned", PAIRS)
        held = np.repeat(folds == TUNE_FOLD, sizes)
        tune, amounts = np.unique(evidence(learned[before[held]], learned[words[held]], pair[paired[held]]), return_counts=True)
        total, pair = learned + counts("tuned", WORDS), pair + counts("tuned", PAIRS)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        base = np.log10((total + 0.5) / (tokens + 0.5 * (distinct + 1)))
        word_counts, word_nth = coded(total[words])
        pair_counts, pair_nth = coded(pair[paired])
        return pa.table({
            "ids": pa.array([row["ids"]], pa.list_(pa.int64())), "sizes": pa.array([row["sizes"]]),
            "known": pa.array([packed(np.bincount(doc, (total > 0)[words], len(sizes)), 4)]),
            "base": pa.array([np.bincount(doc, base[words], len(sizes)).tobytes()]),
            "word_counts": pa.array([word_counts]), "word_nth": pa.array([word_nth]),
            "pair_counts": pa.array([pair_counts]), "pair_nth": pa.array([pair_nth]),
            "tune": pa.array([tune], pa.list_(pa.int64())), "amounts": pa.array([amounts], pa.list_(pa.int64()))})

    return judge


def _scorer(model: Interpolation, tokens: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                sizes = unpacked(row["sizes"], 4).astype(np.int64)
                word = decoded(row["word_counts"], row["word_nth"])
                # A block's last token is an end, as is the one before its first.
                logs = model.log10(np.roll(word, 1), word, decoded(row["pair_counts"], row["pair_nth"]), tokens)
                scores = np.bincount(np.repeat(np.arange(len(sizes)), sizes), logs, len(sizes))
                yield pa.record_batch({
                    "id": pa.array(row["ids"], pa.int64()), "held_out": pa.array([fold(x) == TEST_FOLD for x in row["ids"]]),
                    "n_tokens": pa.array(sizes), "n_known": pa.array(unpacked(row["known"], 4).astype(np.int64)),
                    "train_tokens": pa.array(np.full(len(sizes), tokens)), "base_score": pa.array(np.frombuffer(row["base"])),
                    "score": pa.array(scores)})

    return score


def text_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every whole text.

    One row per input row: the id, held_out (its fold is left out of training),
    n_tokens (words and one end), n_known (those seen in training), train_tokens,
    base_score (shares of single words, smoothed by a half) and score.  Both
    scores count all unseen words as one outcome.  Words are compared without
    regard to the case of A-Z.  A null text is an empty one.  Ids are whole
    numbers and may be null or repeat.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored(texts.mapInArrow(_blocks, "block bigint, ids array<bigint>, sizes binary, words binary, keys binary"), "word-blocks")
    questions = blocks.mapInArrow(_questions((size // RANGE_BYTES).bit_length()),
                                  "block bigint, kind bigint, part bigint, keys binary, learned binary, tuned binary")
    answers = stored(questions.groupBy("kind", "part")
                     .applyInArrow(_counted, "block bigint, kind bigint, part bigint, learned binary, tuned binary,"
                                             "n_learned bigint, n_tuned bigint, distinct bigint"), "word-counts")
    total = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_learned", "n_tuned", "distinct")]).first()
    tokens = total.n_learned + total.n_tuned

    asked = answers.select("block", "kind", "part", "learned", "tuned").groupBy("block")
    judged = stored(blocks.groupBy("block").cogroup(asked)
                    .applyInArrow(_judge(tokens, total.distinct), "ids array<bigint>, sizes binary, known binary, base binary,"
                                                                  "word_counts binary, word_nth binary, pair_counts binary, pair_nth binary,"
                                                                  "tune array<bigint>, amounts array<bigint>"),
                    "word-evidence")
    # One row per kind of evidence: three counts in levels, however large the corpus.
    tune = (judged.select(F.explode(F.arrays_zip("tune", "amounts")).alias("x")).groupBy("x.tune")
            .agg(F.sum("x.amounts").alias("n")).toArrow())
    model = Interpolation(tune.column("tune").to_numpy(), tune.column("n").to_numpy().astype(float), total.n_learned)
    return (judged.drop("tune", "amounts")
            .mapInArrow(_scorer(model, tokens), "id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
                                                "train_tokens bigint, base_score double, score double")
            .withColumnRenamed("id", id_col))
