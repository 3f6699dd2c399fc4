"""Which URLs to keep, by rules and by the company that hosts keep.

Rules decide the URLs they fit. For the rest the links between hosts speak: a host
that trusted hosts link to is likely good, and one that links to blocked hosts is
likely bad. So trust spreads from the hosts of allowed URLs along the links, distrust
spreads from those of blocked URLs against them, both as a personalised PageRank, and
a host is blocked where distrust outweighs trust.

Pages are reduced to weighted host pairs before anything spreads. The pairs of a host
with many neighbours are dealt to several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import text_or_empty

HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
#: Neighbours of a host that one task handles, and host pairs in a task of a round.
NEIGHBOURS = 100_000
#: Tasks that the URLs of one host are dealt to.
DEALT = 16


def host(url: str) -> Column:
    """What stands between the first ``://`` and the path, ASCII letters in lower
    case; empty without ``://``."""
    return F.translate(F.regexp_extract(text_or_empty(url), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(url, link)`` for every link in a page that names another host in full.
    Null pages have none."""
    links = pages.select(F.col(url).alias("url"), F.explode(F.regexp_extract_all(text_or_empty(html), F.lit(HREF), 1)).alias("link"))
    links = links.withColumn("link", F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    return links.where(F.col("link").contains("://"))


def look_up(urls: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add the columns of ``hosts``, a row for each host, to ``urls(host, path)``."""
    hosts = hosts.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    urls = urls.withColumn("_deal", F.pmod(F.xxhash64("path"), F.lit(DEALT)).cast("int"))
    return urls.join(hosts, ["host", "_deal"], "left").drop("_deal")


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` to ``urls(host, path)`` by ``rules(rule, verdict)``.

    A rule is a host, a slash and the beginning of a path. It fits its host and all
    subdomains; of several that fit, the longest wins, then the one with the longer
    host. Both columns are null where none fits. Rules are looked up once for each
    different host.
    """
    rules = rules.select(
        F.substring_index("rule", "/", 1).alias("parent"), F.struct(
            F.length("rule").alias("length"), F.length(F.substring_index("rule", "/", 1)).alias("host_length"),
            "rule", "verdict", F.expr("substr(rule, instr(rule, '/'))").alias("path")).alias("rule"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = urls.select("host").distinct().select("host", F.explode(parents).alias("parent"))
    hosts = hosts.join(rules, "parent").groupBy("host").agg(F.collect_list("rule").alias("rules"))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    urls = look_up(urls, hosts).withColumn("rules", best)
    return urls.withColumns({"rule": F.col("rules.rule"), "rule_verdict": F.col("rules.verdict")}).drop("rules")


def neighbours(pairs: DataFrame) -> DataFrame:
    """``(kind, source, target, share, part)``: how a host passes on what it has.

    Trust goes to the hosts it links to, distrust to those that link to it, in
    proportion to the number of links.
    """
    edges = pairs.select(F.lit("trust").alias("kind"), F.col("a").alias("source"), F.col("b").alias("target"), "links").union(
        pairs.select(F.lit("distrust"), "b", "a", "links"))
    total = edges.groupBy("kind", "source").agg(F.sum("links").alias("all_links"), F.ceil(F.count("*") / NEIGHBOURS).cast("int").alias("parts"))
    return edges.join(total, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("all_links")).alias("share"), F.pmod(F.xxhash64("target"), "parts").cast("int").alias("part"), "parts")


def spread(edges: DataFrame, seeds: DataFrame, damping: float, rounds: int) -> DataFrame:
    """``(kind, host, mass)``: the seeds' mass after it has spread.

    In each round a host passes on the share ``damping`` of what reached it in the
    last one, so what is left out after n rounds is below ``damping``^n of the whole.
    """
    tasks = edges.count() // NEIGHBOURS + 1
    edges = edges.coalesce(tasks).checkpoint()
    parts = edges.groupBy("kind", "source").agg(F.first("parts").alias("parts")).coalesce(tasks).checkpoint()
    reached = [seeds.select("kind", "host", (F.col("mass") * (1 - damping)).alias("mass")).coalesce(tasks).checkpoint()]
    while len(reached) <= rounds and not reached[-1].isEmpty():
        out = reached[-1].withColumnRenamed("host", "source").join(parts, ["kind", "source"])
        out = out.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        reached.append(out.join(edges, ["kind", "source", "part"]).groupBy("kind", F.col("target").alias("host")).agg(
            (F.sum(F.col("mass") * F.col("share")) * damping).alias("mass")).coalesce(tasks).checkpoint())
    return reduce(DataFrame.union, reached).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))


def judge(urls: DataFrame, links: DataFrame, rules: DataFrame, url: str = "url", damping: float = 0.85, rounds: int = 20, threshold: float = 0.5) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``distrust`` and ``verdict``.

    ``links(url, link)`` holds a row for each link found on a page, and ``rules(rule,
    verdict)`` say ``allow`` or ``block``. Where no rule fits, ``verdict`` is ``block`` if
    more than ``threshold`` of what reached the host is distrust, else ``allow``; so it is for hosts
    that nothing reached. ``distrust`` is that share, null if nothing reached the host.

    A host's own URLs, and those that pages link to, make it a seed: of trust by the
    share of allowed ones among those that rules decide, of distrust by the rest. Links
    within a host don't count, and neither do null or relative ones. Existing columns
    with the names of the results are replaced; repeated rows stay.
    """
    urls = urls.drop("host", "path", "rule", "rule_verdict", "distrust", "verdict").withColumns({"host": host(url), "path": path(url)})
    urls = with_rule(urls, rules)
    named = links.select(host("url").alias("a"), host("link").alias("host"), path("link").alias("path")).where("a <> host and a <> '' and host <> ''")
    named = named.groupBy("a", "host", "path").agg(F.count("*").alias("links")).checkpoint()
    pairs = named.groupBy("a", F.col("host").alias("b")).agg(F.sum("links").alias("links"))
    judged = urls.select("host", "rule_verdict").union(with_rule(named.select("host", "path"), rules).select("host", "rule_verdict"))
    allowed = F.avg((F.col("rule_verdict") == "allow").cast("double"))
    seeds = judged.where("rule_verdict is not null").groupBy("host").agg(allowed.alias("allowed"))
    seeds = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), 1 - F.col("allowed"))).alias("kind", "mass"))
    reached = spread(neighbours(pairs).checkpoint(), seeds.where("mass > 0"), damping, rounds)
    distrusted = F.sum(F.when(F.col("kind") == "distrust", F.col("mass")).otherwise(0)) / F.sum("mass")
    urls = look_up(urls, reached.groupBy("host").agg(distrusted.alias("distrust")))
    method = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return urls.withColumn("verdict", F.coalesce("rule_verdict", method)).drop("rule_verdict")
