"""Boilerplate lines, found as templates that recur across documents.

Lines are parsed by a tree of fixed depth: the first level is the number of words,
the next ones are the leading words, with words that hold digits taken as equal.
Within a leaf, a line's words that about as many lines have at the same place as its
other words are constant, and those that far fewer have are variable fields, so
"Page 3 of 17, printed by Ann" and its sisters are one template, however many
pages Ann printed.

Lines of one or two words are compared as they are, and lines without any word stay. The
shorter a line is, the likelier it recurs by chance, so the more documents must share it, and more so in a large corpus.

A template is dropped where unrelated documents share it. Copies of one document
share nearly all their lines, which says nothing about any of them. So the documents
with a line are counted by their other lines: those that few of the others have tell
a document apart, however much text it shares with all, and copies count as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickermood.llm.common import text_or_empty

DIGIT = re.compile("[0-9]")
WORDY = re.compile(r"\w")
#: Leading words that choose a leaf.
DEPTH = 3
#: Share of a line's words behind the leading ones that must be constant for its template to count.
CONSTANT = 0.6
#: Shorter lines need more documents than ``min_docs``, as a line of one word needs so many times more.
SHORT = 6
#: Share of all documents that a line of one word must be in; each further word needs a quarter of that.
CHANCE = 0.01
#: A word is constant if so large a share of the lines that agree in these words have it.
AGREEING = 0.5
#: Share of a document's other words that must tell it apart; with less it is a copy.
APART = 0.2


def parse(docs: DataFrame, min_words: int, with_text: bool = False) -> DataFrame:
    """``(doc, at, words, leaf, line_hash)`` for each line of ``docs(doc, text)`` with
    a letter or digit in it, and its text on request. Words with digits are masked in lines of
    ``min_words`` or more; a shorter line has a leaf of its own. ``at`` numbers the
    lines of a document from 0."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.iloc[start : start + 500]
                found, per_doc = [], []
                for text in some["text"]:
                    before = len(found)
                    for at, line in enumerate(text.split("\n")):
                        if WORDY.search(line):
                            words = line.split()
                            short = len(words) < min_words
                            if not short and DIGIT.search(line):
                                words = ["*" if DIGIT.search(w) else w for w in words]
                            leaf = xxh64_intdigest(f"{len(words)} {' '.join(words if short else words[:DEPTH])}")
                            line = " ".join(words)
                            found.append((at, len(words), leaf, xxh64_intdigest(line), line))
                    per_doc.append(len(found) - before)
                at, words, leaf, line_hash, line = zip(*found, strict=True) if found else [()] * 5
                out = pd.DataFrame({
                    "doc": some["doc"].repeat(per_doc).array, "at": np.array(at, np.int32), "words": np.array(words, np.int32),
                    "leaf": np.array(leaf, np.uint64).view(np.int64), "line_hash": np.array(line_hash, np.uint64).view(np.int64)})
                yield out.assign(line=line) if with_text else out

    schema = f"doc {docs.schema['doc'].dataType.simpleString()}, at int, words int, leaf long, line_hash long"
    return docs.mapInPandas(lines, schema + ", line string" * with_text)


def templates(docs: DataFrame, lines: DataFrame, min_docs: int, min_words: int) -> DataFrame:
    """``(line_hash, template)`` for the lines of leaves that many lines reach.

    A leaf with one kind of line is its own template. Elsewhere each different line
    is taken once, with a count, and its words are looked up among the common ones.
    """
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n"), F.min("line_hash").alias("line_hash"), F.max("line_hash").alias("other"))
    leaves = leaves.where(F.col("n") >= min_docs).checkpoint()
    plain = leaves.where("line_hash = other").select("line_hash", F.col("leaf").alias("template"))
    kinds = parse(docs, min_words, with_text=True).join(leaves.where("line_hash <> other").select("leaf"), "leaf")
    kinds = kinds.groupBy("leaf", "words", "line_hash", "line").agg(F.count("*").alias("n"))
    kinds = kinds.select("leaf", "words", "line_hash", "n", F.posexplode(F.split("line", " ")).alias("place", "word")).where(F.col("place") >= DEPTH)
    kinds = kinds.select("leaf", "words", "line_hash", "n", F.xxhash64("place", "word").alias("word")).checkpoint()
    common = kinds.groupBy("leaf", "word").agg(F.sum("n").alias("lines")).where(F.col("lines") >= min_docs)
    constant = kinds.join(common, ["leaf", "word"]).groupBy("leaf", "words", "line_hash").agg(
        F.sort_array(F.collect_list(F.struct("lines", "word")), asc=False).alias("common"))
    needed = F.greatest(F.ceil(CONSTANT * (F.col("words") - DEPTH)), F.lit(1)).cast("int")
    constant = constant.where(F.size("common") >= needed).withColumn("agreeing", F.element_at("common", needed)["lines"])
    fixed = F.filter("common", lambda w: w["lines"] >= AGREEING * F.col("agreeing"))
    return plain.union(constant.select("line_hash", F.xxhash64("leaf", F.array_sort(F.transform(fixed, lambda w: w["word"])))))


def recurring_lines(docs: DataFrame, min_docs: int, min_words: int) -> DataFrame:
    """``(doc, at)`` of every line to drop from ``docs(doc, text)``."""
    lines = parse(docs, min_words).checkpoint()
    known = templates(docs, lines, min_docs, min_words)
    lines = lines.drop("leaf").join(known, "line_hash", "left").drop("line_hash")
    # A line without a template gets a number of its own, so that these don't meet in one task.
    lines = lines.withColumn("template", F.coalesce("template", F.xxhash64("doc", "at"))).checkpoint()
    reach = lines.groupBy("template", "doc").count().groupBy("template").agg(F.count("*").alias("docs"))
    lines = lines.join(reach.where("docs > 1"), "template", "left").fillna(1, "docs").checkpoint()
    # A document's words by the number of documents that have their lines.
    spread = lines.groupBy("doc", "docs").agg(F.sum("words").alias("words")).groupBy("doc").agg(
        F.sum("words").alias("all_words"), F.collect_list(F.struct("docs", "words")).alias("spread"))
    lines = lines.where(F.col("docs") >= min_docs).join(spread, "doc")
    apart = F.filter("spread", lambda s: s["docs"] * min_docs <= F.col("docs"))
    total = lambda part: F.aggregate(apart, F.lit(0.0), lambda sum_, s: sum_ + part(s))
    lines = lines.select("doc", "at", "template", "words", (F.col("all_words") - F.col("words")).alias("others"),
                         total(lambda s: s["words"]).alias("apart"), total(lambda s: s["words"] / s["docs"]).alias("once"))
    # Each of n copies counts as an n-th of a document.
    part = F.when((F.col("apart") > 0) & (F.col("apart") >= APART * F.col("others")), F.col("once") / F.col("apart")).otherwise(0)
    lines = lines.select("doc", "at", "template", "words", part.alias("part")).checkpoint()
    shared = lines.groupBy("template", "doc").agg(F.max("part").alias("part"), F.max("words").alias("words")).groupBy("template").agg(
        F.round(F.sum("part") + F.max(F.when(F.col("part") == 0, 1).otherwise(0)), 6).alias("sources"), F.max("words").alias("words"))
    needed = F.greatest(min_docs * F.ceil(SHORT / F.col("words")), docs.count() * CHANCE / F.pow(F.lit(4.0), F.col("words") - 1))
    return lines.join(shared.where(F.col("sources") >= needed).select("template"), "template").select("doc", "at")


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 3, min_words: int = 3, dropped: str = "n_dropped") -> DataFrame:
    """``docs`` with the recurring lines cut out of ``text`` and counted in ``dropped``.

    A template of six words or more recurs if ``min_docs`` unrelated documents have it, a shorter one if more have; lines under
    ``min_words`` words recur by their exact words. The other lines keep their order and exact
    text. A null text stays null and a document may end up empty. Rows with equal
    keys are taken as parts of one document. An existing column ``dropped`` is replaced.
    """
    gone = recurring_lines(docs.select(F.col(key).alias("doc"), text_or_empty(text).alias("text")), min_docs, min_words)
    gone = gone.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("at").alias("_gone"))
    # A map finds each line number without a search through all of them.
    gone = gone.select("_doc", F.map_from_arrays("_gone", F.transform("_gone", lambda _: F.lit(True))).alias("_gone"))
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.map_contains_key("_gone", at))
    out = docs.join(gone, F.col(key) == F.col("_doc"), "left")
    return out.withColumns({
        text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
        dropped: F.coalesce(F.cardinality("_gone"), F.lit(0))}).drop("_doc", "_gone")
