"""Every corpus operator on small made-up tables with odd rows, against
brute-force versions or round trips."""

import math
import os
import re
import time
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from imobi.llm import (chat_windows, embedding_links, host_trust, html_text, minhash_dedup, packing, passage_dedup,
                       quality_rules, runners, source_mix, word_model)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = np.random.default_rng(5)


def prose(words: int) -> str:
    """Made-up words that no other text shares."""
    return " ".join("".join(chr(97 + x) for x in RANDOM.integers(0, 26, 6)) for _ in range(words))


PASSAGE = prose(60)
LONG = prose(9000)
BASE = prose(120)
# Made-up documents: copies, a near copy, a shared passage, junk and odd rows.
DOCUMENTS = [
    (1, BASE, "a", 1), (2, BASE, "a", 1), (3, BASE.upper(), "b", 1), (4, BASE + " one more", "b", 1),
    (5, prose(40) + " " + PASSAGE + " " + prose(30), "a", 1), (6, prose(50) + "\n" + PASSAGE + "\n" + prose(10), None, 1),
    (7, "", "a", 0), (8, None, "c", None), (9, " \t\n ", "c", 1), (10, "two words", "c", 1), (11, LONG, "a", 1),
    (12, "spam " * 300, "b", 1), (13, "same line here\n" * 20, "b", 1), (13, "same line here\n" * 20, "b", 1),
    (None, prose(20), None, 1), (14, "Ünïcode &%# " + prose(12), "d", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    """A table with further columns whose names operators use inside."""
    return (spark.createDataFrame(DOCUMENTS, "doc_id long, text string, source string, n int")
            .withColumns({"id": F.lit("x"), "row": F.lit(1), "size": F.lit(2), "spans": F.lit(3), "kept": F.lit(4)})).coalesce(2)


def shingles(text):
    words = WORD.findall((text or "").lower() if (text or "").isascii() else (text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs):
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t, *_ in DOCUMENTS if i}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r.component_id, r.n_shingles) for i, r in got.items() if i} == {i: (root[i], len(sets[i])) for i in sets}
    assert got[None].kept and got[None].component_id is None
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0
    kept = minhash_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14]


def test_quality_measurements_match_brute_force(docs):
    got = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    for i, text, *_ in DOCUMENTS:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 2000 else set()
        covered = {k + j for k, w in enumerate(windows) if w in twice for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
    passing = quality_rules.passing_documents(docs)
    assert passing.columns == docs.columns and {12, 13, 7, 8}.isdisjoint(r.doc_id for r in passing.collect())
    ledger = quality_rules.rule_ledger(docs)
    failed = {r.rule: (r.failed, r.only) for r in quality_rules.ablations(ledger, quality_rules.BASE_POLICY).collect()}
    assert failed == {"few_words": (4, 4), "repeated_words": (3, 3)}
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_repeated_passage_stays_in_the_first_document_only(docs):
    got = {r.doc_id: r for r in passage_dedup.repeated_passages(docs).collect() if r.first_id != r.doc_id}
    assert set(got) == {2, 3, 4, 6} and got[6].first_id == 5
    assert 35 <= got[6].end_word - got[6].start_word <= 60
    cleaned = passage_dedup.without_repeated_passages(docs)
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    before = {i: t for i, t, *_ in DOCUMENTS}
    assert cleaned.columns == docs.columns and cleaned.count() == len(DOCUMENTS)
    assert all(texts[i] == before[i] for i in (1, 5, 7, 8, 9, 10, 11, 14, None))
    assert len(WORD.findall(texts[6])) < 90
    assert passage_dedup.without_repeated_passages(docs.limit(0)).count() == 0


def test_mix_reaches_targets(spark, docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 90 + 10).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 2 > 0, "small").alias("source"))
    rows = source_mix.mixed_rows(many).cache()
    by = rows.groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                        F.sum("size").alias("size")).collect()
    assert math.isclose(sum(r.target for r in by), 1.5 * sum(r["size"] for r in by))
    assert all(abs(r.taken - r.target) <= 100 and r.target <= 2 * r["size"] for r in by)
    assert rows.exceptAll(source_mix.mixed_rows(many)).count() == 0
    odd = source_mix.mixed_documents(docs)
    assert odd.columns == docs.columns and odd.count() > 0
    assert source_mix.mixed_rows(docs.limit(0)).count() == 0


def test_pieces_cover_every_token_once(docs):
    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.encoder(folder).encode_to_numpy
    rows = packing.packed_pieces(docs, folder, window=64).collect()
    got = sorted((r.doc_id or 0, r.start, bytes(r.ids)) for r in rows)
    want = sorted((i or 0, np.append(encode(t or ""), 0).astype("<u4").tobytes()) for i, t, *_ in DOCUMENTS)
    assert sum(len(ids) for _, _, ids in got) == sum(len(ids) for _, ids in want)
    for key, text in want:
        own = {start: ids for i, start, ids in got if i == key}
        assert b"".join(own[s] for s in sorted(own)) == text
    assert all(zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) == 64
    assert packing.packed_pieces(docs.limit(0), folder).count() == 0


@pytest.mark.parametrize("lengths", [{700: 1000}, {600: 50, 300: 7, 1: 3}, {1023: 5}, {}, {3: 10_000}])
def test_packing_plan_places_every_rest_once(lengths):
    counts = np.zeros(1025, np.int64)
    for n, amount in lengths.items():
        counts[n] = amount
    plan, used = packing.PackingPlan(counts), {}
    for n, amount in lengths.items():
        for _, begin, size, sequences, offsets in plan.places(n, np.arange(amount)):
            for s, o in zip(sequences, offsets):
                used.setdefault(int(s), []).append((int(o), size))
    total = 0
    for pieces in used.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 1024
        total += end
    assert total == sum(n * a for n, a in lengths.items())


def test_embedding_links_match_brute_force(spark):
    centers = RANDOM.normal(size=(6, 32))
    vectors = [c + RANDOM.normal(size=32) * s for c in centers for s in (0, 0.02, 0.05, 0.09, 0.12, 0.3)]
    rows = [(i, [float(x) for x in v], i % 2 and 7 or None if i > 33 else 7) for i, v in enumerate(vectors)]
    rows += [(40, rows[0][1], 7), (41, rows[0][1], 8), (42, None, 7), (43, [0.0] * 32, 7), (44, [1.0, None], 7), (45, [float("nan")] * 32, 7), (46, [], 7), (None, rows[0][1], 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("unit", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.embedding_groups(table).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label == 7 and i is not None and i < 41}
    near = {i: {j for j in usable if j != i and usable[i] @ usable[j] >= 0.98} for i in usable}
    root = {i: i for i in got}
    for _ in usable:
        for i in usable:
            root[i] = min([root[i], *(root[j] for j in near[i])])
    assert got == {i: (len(near.get(i, ())), root[i]) for i in got}
    assert embedding_links.embedding_groups(table.limit(0)).count() == 0


def test_trust_follows_links_and_distrust_returns(spark):
    link = '<p><a class="x" href="{}">y</a>'
    pages = [(1, "https://Good.com/a", link.format("http://friend.org/")), (2, "http://friend.org/x?y", None),
             (3, "http://farm.org/", link.format("//bad.net/fr/1") + link.format("HTTP://bad.net/")), (4, "http://bad.net/fr/1", ""),
             (5, "http://bad.net/fr/2#z", ""), (6, None, ""), (7, "no address", ""), (8, "http://a.example.com/en/1", ""), (9, "http://www.example.com/en/1", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(0))
    got = {r.page_id: r for r in host_trust.page_verdicts(table).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (1, 2, 4, 6, 7, 8, 9)] == [
        ("good.com", "/a", "com/", "allow"), ("friend.org", "/x", None, "allow"), ("bad.net", "/fr/1", "net/fr/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow")]
    assert got[2].trust > 0 == got[2].distrust and got[3].verdict == "block"
    assert host_trust.page_verdicts(table.limit(0)).count() == 0


@pytest.mark.parametrize("source, text", [
    ("<title>no</title><p>One  <b>two</b>three<p>Four<br>five", "One twothree\n\nFour\nfive"),
    ("<ul><li>a<li>b<ol><li>x</ol></ul>c", "- a\n- b\n  1. x\n\nc"),
    ("<table><tr><th>Name<th>N<tr><td>apples<td>3</table>", "Name    N\napples  3"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f</table>", "a  b  c\n   d  e\nf"),
    ("<table><tr><td rowspan=0 colspan=2>a<td>b<tr><td>c<tbody><tr><td>d</table>", "a  b\n   c\nd"),
    (f"<table><tr><td>{'word ' * 12}<td>x<tr><td>a<td>{'long ' * 12}</table>",
     f"{'word ' * 8} x\n{('word ' * 4).strip()}\na{' ' * 40}{('long ' * 12).strip()}"),
    (f"<table><tr><td>{'w' * 50} a<td>x<tr><td>b<td>y</table>", f"{'w' * 50}  x\na\nb  y"),
    ("a<div hidden>no</div><i style='display:none'>no</i><script>'</p>'</script><!-- no -->&amp;b", "a&b"),
    ("<pre>  x\n y</pre>", "  x\n y"), ("", ""), (None, None), ("a < b <", "a < b <"), ("<div>" * 5000 + "deep", "deep"),
    ("<div>" * 300 + "a<b hidden>no<i>no</i></b>c<div style='display:none'>no</div>" + "</div>" * 300 + "d", "ac\nd"),
    ("x<a title='it's'>y</a> <b>z</b>", "xy z"), ("x<a y='", "x<a y='"),
])
def test_visible_text(source, text):
    assert html_text.visible_text(source) == text


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "<p>x"), (1, "<p>x"), (None, None)], "page_id long, html string").withColumn("text", F.lit("y"))
    assert sorted(map(tuple, html_text.page_texts(pages).collect()), key=str) == [(1, "x"), (1, "x"), (None, None)]


def test_windows_read_back_as_the_conversation(spark):
    # Made-up turns that hold the format's own marks.
    turns = [(1, 0, "system", "Be brief."), *[(1, n, "user" if n % 2 else "assistant", f"<|end|>\n<|| {n} " + "x" * (n * 17 % 400)) for n in range(1, 150)],
             (2, 0, "user", None), (2, 1, None, "<|turn|>a\nb"), (2, 1, None, "<|turn|>a\nb"), (None, None, "assistant", "ok"), (3, 0, "assistant", "y" * 5000)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("span", F.lit(0))
    windows = chat_windows.training_windows(table, window=300, history=60).cache()
    rows = windows.select("conv_id", "nth", "text", "fresh_from", chat_windows.learned_text(F.col("text"), F.col("loss")).alias("learned"),
                          chat_windows.read_turns(F.expr("substring(text, fresh_from + 1)")).alias("turns")).orderBy("conv_id", "nth").collect()
    for conv in (1, 2, None, 3):
        own = [(role or "", text or "") for i, _, role, text in turns if i == conv]
        assert [tuple(t) for r in rows if r.conv_id == conv for t in r.turns] == own
        assert "".join(r.learned for r in rows if r.conv_id == conv) == "".join(t for role, t in own if role == "assistant")
    first = [r for r in rows if r.conv_id == 1]
    assert len(first) > 10 and all("Be brief." in r.text and len(r.text) <= 1200 for r in first)

    pieces = [p + chat_windows.END for p in "".join(r.text[r.fresh_from:] for r in first).split(chat_windows.END)[:-1]]
    at = 0
    for r in first:
        fits, room = at, 60
        while fits > 1 and (room := room - math.ceil(len(pieces[fits - 1]) / 4)) >= 0:
            fits -= 1
        assert r.text[:r.fresh_from] == "".join(pieces[:min(at, 1)] + pieces[fits:at])
        at += len(r.turns)

    digests = {r.conv_id: r for r in chat_windows.conversation_digests(windows).collect()}
    for conv in (1, 2, None, 3):
        own = [(role or "", text or "") for i, _, role, text in turns if i == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert digests[conv][1:5] == (len(own), sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest(),
                                      len(learned), sha256(learned.encode()).hexdigest())
    assert chat_windows.training_windows(table.limit(0)).count() == 0


def interpolated(rows):
    """log10 probabilities by a plain model of words and word pairs."""
    def counts(folds):
        words, pairs = Counter(), Counter()
        for i, text in rows:
            if word_model.fold(i) in folds:
                tokens = [None, *WORD.findall(text or ""), None]  # an end also stands before the first word
                words.update(tokens[1:])
                pairs.update(zip(tokens, tokens[1:]))
        return words, pairs

    def level(n):
        return round(8 * math.log2(n / 16))

    def bucket(n):
        return n if n < 16 else 16 + level(n) // 8

    def rounded(n):
        return n if n < 16 else 16 * 2 ** (level(n) / 8)

    (words, pairs), tuned = counts({2, 3, 4}), counts({0})[1]
    total, weights = sum(words.values()), {}
    unseen = (sum(n for (_, w), n in tuned.items() if not words[w]) + 0.5) / (sum(tuned.values()) + 1)
    for _ in range(50):
        shares = {}
        for (a, w), n in tuned.items():
            after = min(rounded(pairs[a, w]) / max(rounded(words[a]), 1), 1)
            single = (1 - unseen) * rounded(words[w]) / total if words[w] else unseen
            weight, share = weights.get(bucket(words[a]), 0.5), shares.setdefault(bucket(words[a]), [0.01, 0.01])
            both = weight * after + (1 - weight) * single
            share[0] += n * weight * after / both
            share[1] += n * (1 - weight) * single / both
        weights = {b: x / (x + y) for b, (x, y) in shares.items()}
    weights[0] = 0
    words, pairs = counts({0, 2, 3, 4})
    total = sum(words.values())

    def log10(a, w):
        weight = weights.get(bucket(words[a]), 0.5)
        single = (1 - unseen) * words[w] / total if words[w] else unseen
        return math.log10(weight * pairs[a, w] / max(words[a], 1) + (1 - weight) * single)

    return {i: sum(map(log10, [None, *tokens], [*tokens, None])) for i, text in rows for tokens in [WORD.findall(text or "")]}


def test_word_model_beats_single_words_on_held_out_texts(spark):
    # Made-up language in which each word has few successors.
    words = [prose(1) for _ in range(60)]
    texts, at = [], 0
    for i in range(400):
        text = []
        for _ in range(40):
            at = (at * 7 + int(RANDOM.integers(0, 3))) % 60
            text.append(words[at])
        texts.append((i, " ".join(text)))
    rows = texts + [(900, None), (901, "never seen"), (None, "x"), (3, texts[3][1])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit(0))
    got = word_model.text_scores(table).collect()
    train = [WORD.findall(t or "") + [0] for i, t in rows if word_model.fold(i) != 1]
    counts = {}
    for word in (w for t in train for w in t):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    base = {i: sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in WORD.findall(t or "") + [0]) for i, t in rows}
    assert len(got) == len(rows) and all(r.train_tokens == total and math.isclose(r.base_score, base[r.doc_id], rel_tol=1e-9) for r in got)
    plain = interpolated(rows)
    assert all(math.isclose(r.score, plain[r.doc_id], rel_tol=1e-9) for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert word_model.text_scores(table.limit(0)).count() == 0


def test_near_copies_among_documents_of_one_template_are_linked(spark):
    """Made-up documents on one template, too different to be linked, each with a near copy."""
    template, rows = prose(254).split(), []
    for i in range(100):
        own = template + prose(50).split()
        copy = list(own)
        for at in range(257, 298, 6):
            copy[at] = prose(1)
        rows += [(i, " ".join(own)), (1000 + i, " ".join(copy))]
    sets = {i: shingles(text) for i, text in rows}
    both = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b}
    alike = {(a, b) for (a, b), n in both.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)}
    assert alike == {(i, 1000 + i) for i in range(100)}
    got = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 1000 for i in sets}


def test_shared_passages_that_repeat_a_short_line_are_found(spark):
    """Made-up texts: pairs of documents share one line, repeated, between other words."""
    rows = []
    for i in range(60):
        shared = " ".join([prose(6)] * 12)
        rows += [(k, f"{prose(30)} {shared} {prose(30)}") for k in (i, 1000 + i)]
    got = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.first_id == r.doc_id - 1000} == {1000 + i for i in range(60)}


def test_stored_documents_are_packed_with_their_ids(spark, docs, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    rows = runners.packed_documents(spark, scratch).collect()
    assert rows and all(zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)


@pytest.mark.parametrize("text", [" " * 1_500_000 + "end", "a" + "\n" * 1_500_000, "y" * 1_500_000, "one two <|endoftext|> \t\t three"])
def test_texts_of_one_repeated_character_are_packed(spark, text):
    folder = os.environ["TOKENIZER_DIR"]
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids + [0]
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    own = sorted((r.start, bytes(r.ids)) for r in packing.packed_pieces(docs, folder).collect() if r.doc_id == 1)
    assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == want


def test_unfinished_tags_take_linear_time():
    for part in ("<a x='", "<a x=\"'", "<!", "</a ", "<a "):
        began = time.process_time()
        html_text.visible_text(part * (1_000_000 // len(part)))
        assert time.process_time() - began < 5
