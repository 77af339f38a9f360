"""The overlap of document filters against counting every order document by document."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from imobi.llm import filter_audit
from test_corpus_operators import WORD


def fails(text, copied):
    words = WORD.findall(text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text), "E": copied}


def overlaps(documents, labels):
    """Rows of the audit from (id, text, part) with distinct ids and {id: (quality, toxic)}."""
    first = {}
    for i, text, _ in documents:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = {i: fails(text or "", first[text or ""] < i) for i, text, _ in documents}
    rows = {}
    for part in {part or "" for *_, part in documents}:
        ids = [i for i, _, p in documents if (p or "") == part]
        removed = {}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, k in enumerate(order, 1):
                own = {i for i in ids if failed[i][k]}
                out = own & left
                left -= out
                removed[k] = removed.get(k, 0) + len(out)
                rows[part, "".join(order), step] = [
                    len(left), len(out), len(own) - len(out), sum(sum(failed[i].values()) == 1 for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in out), sum(labels.get(i, (0, 0))[1] == 1 for i in out), k]
        for key, row in rows.items():
            if key[0] == part:
                row[-1] = removed[row[-1]]
    return rows


def made_up_documents():
    random = np.random.default_rng(8)
    texts = [None, "", "Short", "x" * 5000, "word " * 400, "É# " + " ".join(map(str, range(250)))]
    for _ in range(60):
        words = [("W" if random.random() < 0.1 else "w") + str(x) for x in random.integers(0, random.integers(50, 900), random.integers(150, 260))]
        texts.append(" ".join(words) + random.choice(["", "", " 5 %"]))
    return [(int(i), texts[random.integers(len(texts))], random.choice(["a", "b", "b", "b", ""]) or None)
            for i in random.permutation(300) * 7 - 90]


@pytest.mark.parametrize("range_rows", [16, 1 << 16])
def test_audit_matches_counting_every_order(spark, range_rows):
    documents = made_up_documents()
    labels = {i: (n % 3 % 2, n % 5 % 2) for n, (i, *_) in enumerate(documents) if n % 4}
    docs = (spark.createDataFrame([*documents, (None, "no id", "c")], "doc_id long, text string, source string")
            .withColumns({"part": F.lit("x"), "marks": F.lit(1), "id": F.lit(2)}).repartition(3))
    marked = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1), (documents[0][0], None, None), (10**9, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    lists = filter_audit.failing_ids(docs, marked, range_rows=range_rows)
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.filter_interactions(lists).collect()}
    assert got == overlaps(documents, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.failing_ids(docs, labels)).count() == 0


def test_sorted_lists_merge_like_sets():
    random = np.random.default_rng(2)
    for _ in range(200):
        lists = [np.unique(random.integers(0, 60, random.integers(0, n))) for n in (3, 9, 80)]
        a, b, _ = lists
        assert filter_audit.union(lists).tolist() == sorted(set().union(*map(set, lists)))
        assert filter_audit.without(a, b).tolist() == sorted(set(a) - set(b))
        assert filter_audit.without(b, a).tolist() == sorted(set(b) - set(a))
        assert len(filter_audit.common(a, b)) == len(set(a) & set(b))
