"""Judges page addresses by rules and, beyond them, by how their hosts are linked.

Rules allow or block parts of hosts.  The share of a host's pages that rules
allow makes it a source of trust, the blocked share one of distrust.  Trust
follows links from host to host, distrust follows them backwards: a host is
known by the company it links to.  Both are personalised PageRanks over the
links between hosts.  A host whose distrust exceeds its trust by a threshold is
blocked where no rule speaks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imobi.llm.tables import cut
from imobi.operators.joins import join_small_side

DAMPING = 0.85
THRESHOLD = 0.5 * (1 - DAMPING)
TOLERANCE = 1e-4
MAX_STEPS = 50

_LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class AddressRule:
    """``place`` is a host and the beginning of a path, like ``example.com/en/``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.place.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


RULES = (
    AddressRule("allow", "com/"),
    AddressRule("block", "example.com/en/"),
    AddressRule("allow", "www.example.com/en/"),
    AddressRule("block", "net/es/"),
    AddressRule("block", "net/fr/"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judged_addresses(pages: DataFrame, id_col: str, url_col: str, rules: Sequence[AddressRule]) -> DataFrame:
    """Host and path of each address, and the longest rule that fits it."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)).alias("host"),
                        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        own = F.struct(F.lit(rule.place).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(F.col("host"), F.col("path")), own).otherwise(found)
    return rows.withColumn("found", found).select("id", "host", "path", "found.rule", "found.verdict")


def host_links(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Links between different hosts (source, target), each once."""
    source = lower_ascii(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    targets = F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(_LINK_HOST), 1))
    return (pages.select(source.alias("source"), F.explode(targets).alias("target"))
            .withColumn("target", lower_ascii(F.col("target"))).filter("source <> '' and source <> target").distinct())


def propagated(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``seeds`` has host, trust and distrust between 0 and 1.  Both walks advance
    together; they end when no host's value moves by more than the tolerance.
    """
    forth = links.select(F.lit("trust").alias("walk"), F.col("source").alias("host"), F.col("target").alias("next"))
    back = links.select(F.lit("distrust").alias("walk"), F.col("target").alias("host"), F.col("source").alias("next"))
    steps = forth.unionByName(back)
    share = steps.groupBy("walk", "host").agg((DAMPING / F.count("*")).alias("share"))
    steps = cut(steps.join(share, ["walk", "host"]))
    start = cut(seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust")))
                             .alias("walk", "value")).filter("value > 0").withColumn("value", (1 - DAMPING) * F.col("value")))
    ranks = start
    for _ in range(MAX_STEPS):
        moved = steps.join(ranks, ["walk", "host"]).select("walk", F.col("next").alias("host"), (F.col("share") * F.col("value")).alias("value"))
        new = (start.select("walk", "host", "value", F.lit(0.0).alias("was"))
               .unionByName(moved.withColumn("was", F.lit(0.0)))
               .unionByName(ranks.select("walk", "host", F.lit(0.0).alias("value"), F.col("value").alias("was")))
               .groupBy("walk", "host").agg(F.sum("value").alias("value"), F.sum("was").alias("was")))
        new = cut(new)
        change = new.agg(F.max(F.abs(F.col("value") - F.col("was")))).first()[0]
        ranks = new.drop("was")
        if not change or change < TOLERANCE:
            break
    value = {walk: F.sum(F.when(F.col("walk") == walk, F.col("value")).otherwise(0.0)).alias(walk) for walk in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*value.values())


def page_verdicts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  rules: Sequence[AddressRule] = RULES) -> DataFrame:
    """Allows or blocks every page.

    One row per input row: the id, host (lower case), path, rule (the longest
    that fits, else null), verdict (allow or block), trust and distrust of the
    host.  An address that is null or has no ``://`` has an empty host and path;
    it is allowed, as is a host that nothing is known about.  Null html has no
    links.  Other columns are ignored.
    """
    judged = judged_addresses(pages, id_col, url_col, rules)
    allowed, blocked = (F.avg((F.coalesce("verdict", F.lit("")) == v).cast("double")) for v in ("allow", "block"))
    seeds = judged.filter("host <> ''").groupBy("host").agg(allowed.alias("trust"), blocked.alias("distrust"))
    hosts = propagated(host_links(pages, url_col, html_col), seeds)
    method = F.when(F.col("distrust") - F.col("trust") >= THRESHOLD, "block").otherwise("allow")
    return (join_small_side(judged, hosts, "host", "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", method).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
