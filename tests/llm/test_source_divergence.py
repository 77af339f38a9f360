"""How sources of a language differ, against counting terms one by one."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from imobi.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def divergence(documents, top):
    """The rows of the report from (text, lang, source)."""
    rows = []
    for lang in {x or "" for _, x, _ in documents}:
        own = [(TERM.findall(lowered(text or "")), source or "") for text, x, source in documents if (x or "") == lang]
        seen = Counter(term for terms, _ in own for term in set(terms))
        kept = {term for term, n in seen.items() if n >= 3}

        def shares(texts):
            counts = Counter(term for terms in texts for term in terms if term in kept)
            size = sum(counts.values())
            return counts, {t: 1 + 10**9 * (counts[t] + 1) // (size + len(kept)) for t in kept}

        whole = shares([terms for terms, _ in own])[1]
        sources = {s: shares([terms for terms, source in own if source == s]) for s in {s for _, s in own}}
        for s, (counts, p) in sources.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, (_, q) in sources.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if counts[t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(rows)


def test_report_matches_counting_terms(spark):
    random = np.random.default_rng(4)
    # Made-up words, some equal but for case, some beyond ASCII.
    words = [*"the The THE of é É ñandú 漢字 a-b x1y 🙂".split(), *("w" + "abcdefghij"[i % 10] * (i // 10 + 1) for i in range(80))]
    documents = [(" ".join(random.choice(words, random.integers(0, 60), p=None)), str(random.choice(["en", "en", "de"])),
                  str(random.choice(["s1", "s1", "s2", "s3", "é"]))) for _ in range(150)]
    documents += [(None, None, None), ("12 34", "en", None), ("one word", None, "s1"), ("the " * 5000, "en", "s2"), ("", "fr", "s1")]
    documents += [documents[0]] * 3
    table = (spark.createDataFrame(documents, "text string, lang string, source string")
             .withColumns({"n": F.lit(1), "term": F.lit("x"), "item": F.lit("y"), "docs": F.lit(2)}).repartition(4))
    for top in (7, 200):
        got = source_divergence.source_divergence(table, top=top).collect()
        assert sorted(map(tuple, got)) == divergence(documents, top)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0
