"""Sentiment of whole texts from a trained three-class model that is stored as tables.

``pieces(piece, embedding)`` holds the word pieces the model knows and ``units(layer,
position, bias, weights)`` its network. A text is read up to the model's limit of tokens: its words are
cut into pieces, their embeddings averaged, and the average goes through a layer of
rectified units to three outputs: Neutral, Positive, Negative.

Texts repeat the same words, so each different word is cut once, by joining
its substrings with the pieces, and the result is joined back to where the word stands.
The network is small, and becomes column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermood.operators.sentiment import CLASSES, label_rule, softmax3, top_class

MAX_TOKENS = 512
#: A longer word is unknown as a whole.
MAX_WORD = 100
FIRST, LAST, UNKNOWN = "[CLS]", "[SEP]", "[UNK]"


def cut_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(word, pieces, embeddings)`` for each different word of ``words(word)``.

    From the left, the longest known piece is cut off each time; after the first one, pieces
    are those marked ``##``. A word that can't be cut to its end is one unknown piece.
    """
    words = words.select("word").distinct()
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 0
    tries = words.where(F.length("word") <= MAX_WORD).select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    tries = tries.select("word", "start", F.explode(F.sequence(F.lit(1), F.least(F.length("word") - F.col("start") + 1, F.lit(longest)))).alias("n"))
    piece = F.concat(F.when(F.col("start") > 1, "##").otherwise(""), F.substring("word", F.col("start"), F.col("n")))
    found = tries.withColumn("piece", piece).join(pieces, "piece").groupBy("word", "start").agg(F.max_by(F.struct("n", "piece", "embedding"), "n").alias("cut"))
    found = found.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("start", "cut"))).alias("cuts"))
    starts = F.expr("""aggregate(sequence(1, length(word)), struct(1 as next, cast(array() as array<int>) as starts),
        (s, at) -> if(at = s.next and map_contains_key(cuts, at), struct(at + cuts[at].n as next, array_append(s.starts, at) as starts), s))""")
    found = found.withColumn("walk", starts).where(F.col("walk.next") == F.length("word") + 1)
    taken = found.select("word", F.transform("walk.starts", lambda at: F.col("cuts")[at]).alias("taken"))
    unknown = pieces.where(F.col("piece") == UNKNOWN).select(F.struct(F.lit(0).alias("n"), "piece", "embedding")).first()
    rest = F.array(F.struct(F.lit(0).alias("n"), F.lit(UNKNOWN).alias("piece"), F.array(*map(F.lit, unknown[0]["embedding"])).alias("embedding")))
    return words.join(taken, "word", "left").withColumn("taken", F.coalesce("taken", rest)).select(
        "word", F.col("taken.piece").alias("pieces"), F.col("taken.embedding").alias("embeddings"))


def mean_embeddings(texts: DataFrame, pieces: DataFrame, key: str, text: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(key, n_tokens, embedding)``: the mean over a text's first tokens, the marks at
    its ends included. Texts without words are left out."""
    room = max_tokens - 2
    # A word has at least one piece, so later words are never read.
    words = F.slice(F.filter(F.split(text, " "), lambda w: w != ""), 1, room)
    words = texts.select(key, F.posexplode(words).alias("at", "word")).checkpoint()
    placed = words.join(cut_words(words, pieces), "word")
    before = F.coalesce(F.sum(F.size("embeddings")).over(Window.partitionBy(key).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.withColumn("read", F.slice("embeddings", 1, F.greatest(F.lit(room) - before, F.lit(0)).cast("int")))
    ends = pieces.where(F.col("piece").isin(FIRST, LAST)).select("embedding").collect()
    width = len(ends[0]["embedding"])

    def summed(i: int) -> Column:
        return F.sum(F.aggregate("read", F.lit(0.0), lambda s, e: s + e[i])) + sum(e["embedding"][i] for e in ends)

    n = F.sum(F.size("read")) + len(ends)
    return placed.groupBy(key).agg(n.alias("n_tokens"), F.array(*[summed(i) / n for i in range(width)]).alias("embedding"))


def logits(units: DataFrame, embedding: str) -> list[Column]:
    """The network's three outputs for a column of mean embeddings."""
    layers: dict[str, list] = {"hidden": [], "output": []}
    for u in units.orderBy("position").collect():
        layers[u["layer"]].append(u)

    def layer(name: str, inputs: str) -> list[Column]:
        return [sum((F.col(inputs)[i] * w for i, w in enumerate(u["weights"])), F.lit(u["bias"])) for u in layers[name]]

    hidden = F.array(*[F.greatest(h, F.lit(0.0)) for h in layer("hidden", embedding)])
    outputs = [F.array(F.lit(u["bias"]), *map(F.lit, u["weights"])) for u in layers["output"]]
    return [F.aggregate(F.zip_with(hidden, F.slice(o, 2, F.size(o) - 1), lambda h, w: h * w), o[0], lambda s, x: s + x) for o in outputs]


def model_scores(texts: DataFrame, pieces: DataFrame, units: DataFrame, key: str = "post_id", text: str = "cleaned_comments") -> DataFrame:
    """Per text: ``n_tokens`` read, three probabilities, the top class and the label.

    Each key must stand for one text, in lower case and without punctuation. Blank and null texts aren't scored: their
    probabilities and top class are null, ``n_tokens`` is 0, and the label is Negative.
    """
    scored = mean_embeddings(texts, pieces, key, text)
    scored = scored.select(key, "n_tokens", F.array(*logits(units, "embedding")).alias("out"))
    scored = texts.select(key).join(scored, key, "left")
    names = ["p_neutral", "p_positive", "p_negative"]
    scored = scored.withColumns(dict(zip(names, softmax3(*[F.col("out")[i] for i in range(3)]), strict=True)))
    p = [F.col(n) for n in names]
    top = F.array(*map(F.lit, CLASSES))[top_class(*p)]
    return scored.select(key, F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), *names, F.when(F.col("out").isNotNull(), top).alias("top_class"),
                         label_rule(*p, F.col("out").isNull()).alias("label"))

