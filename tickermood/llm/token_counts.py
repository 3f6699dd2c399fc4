"""Token totals for every context limit from one exact length histogram.

Documents are counted by their encoded length. Sums over the longer lengths then
tell how many documents a context limit would cut, how many tokens that would lose
and which share of documents fits, without another look at any text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths per block: sums run within blocks at once, and over the few block totals.
BLOCK = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per encoded length that occurs, read as a context limit.

    ``n_docs`` documents have exactly this length and ``docs_over`` are longer;
    ``share_within`` is the share that fits. ``tokens_kept`` remain when longer
    documents are truncated to the limit, and ``tokens_cut`` are lost. Null lengths
    are left out, and an empty table gives no rows.
    """
    # Written once, and filtered after counting: lengths may be costly to work out.
    rows = lengths.groupBy(F.col(length).cast("long").alias("context_limit")).agg(F.count("*").alias("n_docs")).checkpoint().where("context_limit is not null")
    rows = rows.withColumns({"tokens": F.col("context_limit") * F.col("n_docs"), "block": F.floor(F.col("context_limit") / BLOCK)})
    totals = rows.groupBy("block").agg(F.sum("n_docs").alias("docs_in_block"), F.sum("tokens").alias("tokens_in_block"))
    later, all_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    after = lambda c: F.coalesce(F.sum(c).over(later), F.lit(0))
    totals = totals.select("block", after("docs_in_block").alias("docs_after"), after("tokens_in_block").alias("tokens_after"),
                           F.sum("docs_in_block").over(all_blocks).alias("all_docs"), F.sum("tokens_in_block").over(all_blocks).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(totals, "block").withColumns({
        "docs_over": F.col("docs_after") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)),
        "tokens_over": F.col("tokens_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))})
    cut = F.col("tokens_over") - F.col("docs_over") * F.col("context_limit")
    return rows.select("context_limit", "n_docs", "docs_over", (1 - F.col("docs_over") / F.col("all_docs")).alias("share_within"),
                       (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"))


def tokens_within(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``(context_limit, tokens_kept)`` for any limits, from a length histogram."""
    kept = [F.struct(F.lit(n).cast("long").alias("context_limit"), F.sum(F.least("context_limit", F.lit(n)) * F.col("n_docs")).alias("tokens_kept")) for n in limits]
    return histogram.agg(F.array(*kept).alias("limits")).select(F.inline("limits"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """``(share, context_limit)``: the smallest length that so many documents fit in."""
    least = [F.struct(F.lit(s).cast("double").alias("share"), F.min(F.when(F.col("share_within") >= s, F.col("context_limit"))).alias("context_limit")) for s in shares]
    return histogram.agg(F.array(*least).alias("shares")).select(F.inline("shares"))
