"""Strings of 50 bytes that earlier documents hold, against a table of all of them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from imobi.llm import shared_strings


def expected(documents):
    """Removed runs and remaining bytes of (id, text), in the given order."""
    first = {}
    texts = [(i, (text or "").encode()) for i, text in documents]
    for i, data in texts:
        if i is not None:
            for k in range(len(data) - 49):
                first[data[k:k + 50]] = min(i, first.get(data[k:k + 50], i))
    rows = []
    for i, data in texts:
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if i is not None and first[data[k:k + 50]] < i:
                gone[k:k + 50] = b"\x01" * 50
        edges = np.flatnonzero(np.diff([0, *gone, 0])).reshape(-1, 2).tolist()
        rows.append((i, edges, bytes(c for c, g in zip(data, gone) if not g)))
    return rows


def made_up_documents():
    """Shared passages, insertions, repeating texts, characters beyond ASCII and NUL, in no order of id."""
    random = np.random.default_rng(3)

    def text(n, letters="abcdefgh é\0漢"):
        return "".join(random.choice(list(letters), n))

    passages = [text(n) for n in (30, 49, 50, 51, 80, 300, 2000)] + ["ab" * 200, "spam " * 90, "\0" * 120, "x" * 49, "x" * 50, "x" * 700]
    documents = []
    for i in random.permutation(160):
        parts = [text(random.integers(0, 90))]
        for _ in range(random.integers(0, 4)):
            passage = passages[random.integers(len(passages))]
            cut = random.integers(0, len(passage) // 2 + 1)
            parts += [passage[cut:] if random.random() < 0.4 else passage, text(random.integers(0, 60))]
        documents.append((int(i) * 3 - 100, "".join(parts)))
    one = max(documents, key=lambda row: len(row[1]))[1]
    return documents + [(1000 + i, one) for i in range(20)] + [(5000, None), (5001, ""), (None, one), (7000, one), (7000, one), (-500, one[40:400])]


@pytest.mark.parametrize("task_bytes", [12 << 20, 9_000])
def test_removed_strings_match_a_table_of_all_strings(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(shared_strings, "TASK_BYTES", task_bytes)
    documents = made_up_documents()
    docs = (spark.createDataFrame(documents, "doc_id long, text string")
            .withColumns({"id": F.lit("x"), "tag": F.lit(1), "found": F.lit(2)}).repartition(3))
    got = [(r.doc_id, [list(s) for s in r.spans], bytes(r.kept)) for r in shared_strings.without_shared_strings(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected(documents), key=repr)


def test_long_texts_are_cut_in_blocks(monkeypatch):
    monkeypatch.setattr(shared_strings, "BLOCK", 700)
    monkeypatch.setattr(shared_strings, "PACKED_BYTES", 20_000)
    monkeypatch.setattr(shared_strings, "COMPARED", 5)
    documents = [(i, text) for i, text in made_up_documents() if i is not None and i < 5000]
    table = pa.table({"id": [i for i, _ in documents], "tag": [0] * len(documents), "text": [text for _, text in documents]})
    rows = pa.Table.from_batches(shared_strings._packed_pieces(3, [0, 40, 300])(table.to_batches()))
    found = pa.Table.from_batches(shared_strings._matches(rows.sort_by([("task", "ascending"), ("batch", "ascending")]).to_batches()))
    for i, spans, _ in expected(documents):
        own = found.filter(pc.equal(found["id"], i))
        assert shared_strings._spans(0, own["place"].to_numpy(), own["strings"].to_numpy()).tolist() == spans


def test_no_documents(spark):
    assert shared_strings.without_shared_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_levels_stay_few():
    levels = shared_strings.SuffixLevels()
    random = np.random.default_rng(1)
    packer = shared_strings._Packer(1, [])
    for i in range(60):
        raw = random.integers(97, 120, 400).astype(np.uint8)
        packer.add(np.array([i]), np.array([0]), raw, np.array([0, 400]), 0)
        rows = [row for batch in packer.rows() for row in batch.to_pylist()]
        assert not len(levels.matches(shared_strings._Pieces(rows))[0])
    assert len(levels.levels) <= 7
    sizes = [len(anchors) for anchors, *_ in levels.levels]
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
