"""The pipeline over a small table of made-up documents."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

RANDOM = np.random.default_rng(11)


def prose(words: int) -> str:
    """Made-up words that no other text shares."""
    return " ".join("".join(chr(97 + x) for x in RANDOM.integers(0, 26, 6)) for _ in range(words))


PASSAGE = prose(70)
CLEAN = {i: prose(150 + 20 * i) for i in range(1, 13)}
SHARING = {i: f"{prose(120)}\n{PASSAGE}\n{prose(120)}" for i in (20, 21, 22)}
NEAR_COPIES = {31: CLEAN[1] + " more", 32: CLEAN[2]}
JUNK = {40: "spam " * 300, 41: "two words", 42: "", 43: None}
WIDE = {50: prose(80) + " " * 1_000_000 + prose(80)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [(i, text, (None, "web", "book")[i % 3], "en") for part in (CLEAN, SHARING, NEAR_COPIES, JUNK, WIDE) for i, text in part.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_works_on_what_the_one_before_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, texts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        texts.append({r.doc_id: r.text for r in docs.collect()})
    good, distinct, passages = texts
    assert not good.keys() & JUNK.keys() and good == CLEAN | SHARING | NEAR_COPIES | {i: t for i, t in WIDE.items() if i in good}
    assert distinct == {i: t for i, t in good.items() if i not in NEAR_COPIES}
    assert passages.keys() == distinct.keys() and all(passages[i] == distinct[i] for i in distinct if i not in (21, 22))
    middle = " ".join(PASSAGE.split()[20:50])
    assert [i for i in sorted(passages) if middle in passages[i]] == [20]

    mixed = corpus_pipeline.STAGES[3][1](spark, docs, tables)
    assert mixed.columns == columns
    assert all(passages[r.doc_id] == r.text for r in mixed.collect())


def test_packed_sequences_have_no_gaps_and_read_back_as_the_documents(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    kept = CLEAN | SHARING | WIDE
    assert pieces and {p.doc_id for p in pieces} <= kept.keys()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    taken = {}
    for p in sorted(pieces, key=lambda p: p.start):
        taken.setdefault(p.doc_id, []).append(p)
    once = {i: own for i, own in taken.items() if i in CLEAN and sum(p.length for p in own) == own[0].doc_tokens}
    assert once
    for i, own in once.items():
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids[-1] == 0 and tokenizer.decode(ids[:-1]) == CLEAN[i]
