"""Removes passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the last four words of a text and ends a chunk where it
falls below a threshold, on average every fifth word.  Where twelve words hold no
such end, their smallest hash ends a chunk, each time it occurs, so lines that
repeat are cut too.  Chunk ends depend only on the words around them, so a passage is cut alike wherever it stands, and an
insertion changes only the chunks that it touches.  Chunks are compared by
digest.  The document of smallest id keeps a chunk; a run of repeated chunks of
at least 18 words in another document is a repeated passage.  A few words at
either end of a passage escape, so nearly all passages of 50 words are caught,
and shorter common phrases are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imobi.llm.tables import cut, stored
from imobi.llm.text_arrays import span_hashes, text_bytes, text_slices, word_hashes, word_spans
from imobi.operators.joins import with_group_least

GEAR_WORDS = 4
MEAN_CHUNK_WORDS = 5
MAX_CHUNK_WORDS = 12
MIN_PASSAGE_WORDS = 18
DIGEST_WORDS = 8


def _chunk_ends(rolled: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a chunk ends with each word: at hashes below the threshold, and at
    the smallest of every ``MAX_CHUNK_WORDS`` words of a text that have none."""
    keys = (rolled >> np.uint64(32)).astype(np.uint32)
    keys[keys < (1 << 32) // MEAN_CHUNK_WORDS] = 0
    windows = len(keys) - MAX_CHUNK_WORDS + 1
    bound = np.zeros(len(keys), np.uint32)
    if windows > 0:
        least = keys[:windows].copy()
        for ahead in range(1, MAX_CHUNK_WORDS):
            np.minimum(least, keys[ahead:ahead + windows], out=least)
        least[owner[:windows] != owner[MAX_CHUNK_WORDS - 1:]] = 0
        for ahead in range(MAX_CHUNK_WORDS):
            np.maximum(bound[ahead:ahead + windows], least, out=bound[ahead:ahead + windows])
    return keys == bound


def chunks(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray,
           owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and digest of every chunk of the given words."""
    words = word_hashes(raw, begins, ends)
    if not len(words):
        return owner[:0], owner[:0], words
    rolled = words.copy()
    for back in range(1, GEAR_WORDS):
        rolled[back:] += np.where(owner[back:] == owner[:-back], words[:-back] << np.uint64(back), np.uint64(0))
    last = _chunk_ends(rolled, owner)
    last[:-1] |= owner[1:] != owner[:-1]
    last[-1] = True
    stop = np.flatnonzero(last) + 1
    start = np.concatenate([[0], stop[:-1]])
    # A chunk of one or two common words stands in many texts by chance, so the
    # digest takes in what follows up to eight words.
    upto = np.minimum(np.maximum(stop, start + DIGEST_WORDS), np.searchsorted(owner, owner[start], "right"))
    return start, stop, span_hashes(words, start, upto)


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in text_slices(batch.column("text")):
            raw, offsets = text_bytes(batch.column("text").slice(lo, hi - lo))
            begins, ends, owner = word_spans(raw, offsets)
            start, stop, digest = chunks(raw, begins, ends, owner)
            if not len(start):
                continue
            text = owner[start]
            first = np.searchsorted(owner, text)
            # Chunks that the same text already had are repeats without asking others.
            order = np.lexsort((start, digest, text))
            again = np.zeros(len(start), bool)
            again[order[1:]] = (digest[order[1:]] == digest[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
            place = (start - first) << 32 | (stop - first)
            yield pa.record_batch([pa.array(digest.view(np.int64)), batch.column("id").take(pa.array(text + lo)),
                                   pa.array(place), pa.array(again)], ["digest", "id", "place", "again"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Passages of a document that stand in a document of smaller id, or
    earlier in the same one.

    One row per passage: the id, first_id (smallest id that has a part of it),
    start_word and end_word (counted from 0, end excluded) and check (a digest
    of its chunks).  Words are compared without regard to the case of A-Z and
    to white space.  Rows that share an id count as one document, rows without
    an id and texts without words have no passages, and other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    found = stored(texts.mapInArrow(_chunk_rows, "digest bigint, id bigint, place bigint, again boolean"), "passage-chunks")
    columns = ["id", "place", "digest", "first_id"]
    elsewhere = with_group_least(found.select("id", "place", "digest"), "digest", "id", "first_id").filter("id > first_id")
    within = found.filter("again").withColumn("first_id", F.col("id")).select(columns)
    repeats = (elsewhere.unionByName(within).groupBy("id", "place")
               .agg(F.min("first_id").alias("first_id"), F.min("digest").alias("digest"))
               .withColumns({"start_word": F.shiftright("place", 32), "end_word": F.col("place").bitwiseAND(0xFFFFFFFF)}))
    in_order = Window.partitionBy("id").orderBy("start_word", "end_word")
    apart = F.coalesce((F.lag("end_word").over(in_order) != F.col("start_word")).cast("int"), F.lit(1))
    runs = (repeats.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
            .groupBy("id", "run").agg(F.min("first_id").alias("first_id"), F.min("start_word").alias("start_word"),
                                      F.max("end_word").alias("end_word"), F.bit_xor("digest").alias("check")))
    return (runs.filter(F.col("end_word") - F.col("start_word") >= min_words).drop("run")
            .withColumnRenamed("id", id_col))


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for at, spans in enumerate(batch.column("spans").to_pylist()):
            if not spans or not texts[at]:
                continue
            raw, offsets = text_bytes(pa.array([texts[at]]))
            begins, ends, owner = word_spans(raw, offsets)
            start, stop, digest = chunks(raw, begins, ends, owner)
            keep = np.ones(len(raw), bool)
            for span in spans:
                inside = (start >= span["start_word"]) & (stop <= span["end_word"])
                # Another row may share the id with another text: its chunks differ.
                if np.bitwise_xor.reduce(digest[inside], initial=np.uint64(0)).view(np.int64) == span["check"]:
                    upto = begins[span["end_word"]] if span["end_word"] < len(begins) else len(raw)
                    keep[begins[span["start_word"]]:upto] = False
            texts[at] = raw[keep].tobytes().decode()
        yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", compression_level=1)
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        data = [codec.compress(text.as_buffer(), asbytes=True) if text.is_valid else None for text in texts]
        yield pa.record_batch([batch.column("row"), pc.binary_length(texts).cast(pa.int64()), pa.array(data, pa.binary())],
                              ["row", "size", "data"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes = batch.column("size").to_pylist()
        texts = [None if size is None else codec.decompress(data.as_buffer(), size, asbytes=True)
                 for size, data in zip(sizes, batch.column("data"))]
        yield pa.record_batch([batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), batch.column("spans")],
                              ["row", "text", "spans"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """The rows of ``docs`` with each repeated passage left only where it stands
    first; see :func:`repeated_passages`.  All other columns stay as they are.
    """
    spans = cut(repeated_passages(docs, id_col, text_col, min_words)
                .groupBy(F.col(id_col).alias("span_id"))
                .agg(F.collect_list(F.struct("start_word", "end_word", "check")).alias("spans")))
    names = docs.columns
    slots = [f"c{i}" for i in range(len(names))]
    id_slot, text_slot = slots[names.index(id_col)], slots[names.index(text_col)]
    row = F.struct(*[c for c in slots if c != text_slot]).alias("row")
    rows = docs.toDF(*slots)
    schema = rows.select(row, F.col(text_slot).cast("string").alias("text")).schema
    packed = T.StructType([schema["row"], T.StructField("size", T.LongType()), T.StructField("data", T.BinaryType())])
    return (rows.select(row, F.col(text_slot).alias("text")).mapInArrow(_packed, packed)
            .join(spans, F.col(f"row.{id_slot}") == F.col("span_id"), "left").select("row", "size", "data", "spans")
            .mapInArrow(lambda batches: _without_passages(_unpacked(batches)), schema)
            .select("row.*", F.col("text").alias(text_slot)).select(*slots).toDF(*names))
