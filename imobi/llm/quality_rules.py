"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy -- a named, versioned set of rules --
is a bit mask applied later, and leaving a rule out of a policy is answered
from the stored bits without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAKS = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Failure condition of every rule over the measurements.  A rule's bit is its
#: position; new rules go to the end, so stored ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document passes if none of them failed."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_words"))
CORPUS_POLICY = Policy("corpus-1", tuple(RULES))


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more."""

    def covered(windows: Column) -> Column:
        def positions(ordered: Column) -> Column:
            twin = F.filter(ordered, lambda x, i: (x.h == F.get(ordered, i - 1).h) | (x.h == F.get(ordered, i + 1).h))
            return F.array_sort(F.transform(twin, lambda x: x.i))

        def spread(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _bound(_bound(ordered, positions), spread)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(repeats)

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
                           lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("bigint")).otherwise(
        _bound(_bound(hashes, windows), covered))


def _measurements(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            _bound(lines, lambda x: F.struct(
                F.size(x).cast("bigint").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("repeated"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"))

    return _bound(F.filter(F.split(text, WORD_BREAKS, -1), lambda w: w != ""), measured)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every document.

    One row per input row: the id, n_words, word_chars (code points inside
    words), n_symbols (characters of ``#*$%&|<>``), n_lines (lines with a
    word), n_dup_lines (those equal to an earlier line), n_repeat_words (words
    in five-word windows that occur twice or more in the text) and failures,
    one bit per rule of :data:`RULES`.  A null text measures as an empty one.
    """
    measured = docs.select(F.col(id_col), _measurements(F.coalesce(F.col(text_col), F.lit(""))).alias("m"))
    flat = measured.select(id_col, "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.n").alias("n_lines"),
                           F.col("m.lines.repeated").alias("n_dup_lines"), "m.n_repeat_words")
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(RULES.values())]
    return flat.withColumn("failures", sum(bits[1:], bits[0]).cast("bigint"))


def fails(policy: Policy, failures: str = "failures") -> Column:
    return F.col(failures).bitwiseAND(policy.mask) != 0


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with the policy's version and kept, its verdict."""
    return ledger.withColumns({"policy": F.lit(policy.version), "kept": ~fails(policy)})


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy decides.

    One row per rule: failed (documents that break it) and only (documents
    that the policy would keep without it).  Documents are first counted per
    failure pattern, of which there are at most two to the number of rules.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(policy.mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit"))
                                for r in policy.rules])).alias("r")
    return (patterns.select("bits", "n", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only")))


def passing_documents(docs: DataFrame, policy: Policy = CORPUS_POLICY, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes the policy."""
    names = docs.columns
    slots = [f"c{i}" for i in range(len(names))]
    rows = docs.toDF(*slots).select(F.struct(*slots).alias("row"))
    ledger = rule_ledger(rows.withColumn("text", F.col(f"row.{slots[names.index(text_col)]}")), "row")
    return ledger.filter(~fails(policy)).select("row.*").toDF(*names)
