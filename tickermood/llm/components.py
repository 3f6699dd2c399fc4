"""Connected components of a link table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is the
    smallest node reachable. Nodes linked only to themselves, and links with a null
    end, are left out.

    Alternates two steps until nothing changes: every node hands its larger, then
    its smaller neighbours to the smallest one around it. Links never multiply,
    and the number of rounds grows with the logarithm of the longest chain. Each
    round is written to the checkpoint folder, so a lost executor costs one round.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = links.where("node > component").distinct().checkpoint()
    before = None
    while (now := fingerprint(links)) != before:
        before = now
        links = hand_over(hand_over(links, larger=True), larger=False).distinct().checkpoint()
    return links


def hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest around it."""
    around = links
    if larger:
        around = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = around.groupBy("node").agg(F.min("component").alias("least"))
    moved = around.join(least, "node")
    if larger:
        return moved.where("component > node").select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
    moved = moved.select(F.explode(F.array(
        F.struct(F.col("component").alias("node"), F.col("least").alias("component")),
        F.struct(F.col("node"), F.col("least").alias("component")))).alias("link")).select("link.*")
    return moved.where("node > component")


def fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()
    return tuple(row)
