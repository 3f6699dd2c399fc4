"""Post cleaning, sentiment labels and the daily sentiment summary.

Labels come from word lists here, or from a trained model in ``scoring``. Both follow
the same two-label rule: confident Neutral becomes Positive, unsure Neutral and
blank text Negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickermood.functions.text import clean_text

# Word lists of the stand-in scorer: tokens counted as positive ...
POSITIVE_WORDS = [
    "rally", "bullish", "gain", "gains", "strong", "upgrade", "beat", "surge", "profit",
    "outperform", "breakout", "buy", "rebound", "record", "upside", "growth",
]
# ... and as negative.
NEGATIVE_WORDS = [
    "crash", "bearish", "loss", "losses", "weak", "downgrade", "miss", "plunge", "fraud",
    "sell", "dump", "selloff", "slump", "default", "downside", "scam",
]
# Class ids of the three-class scorer, in id order.
CLASSES = ["Neutral", "Positive", "Negative"]
NEUTRAL_THRESHOLD = 0.65


def clean_posts(raw: DataFrame, columns=(("title", "cleaned_title"), ("body", "cleaned_body"), ("comments", "cleaned_comments"))) -> DataFrame:
    """Append the cleaned form of each text column, keeping the originals."""
    return raw.withColumns({out: clean_text(F.col(src)) for src, out in columns})


def _count_in(tokens: Column, words: list[str]) -> Column:
    return F.size(F.filter(tokens, lambda t: t.isin(words))).cast("int")


def lexicon_labels(cleaned: DataFrame, text: str = "cleaned_comments", date_col: str = "timestamp") -> DataFrame:
    """Stand-in labels from word counts: more positive hits -> Positive, more
    negative -> Negative, a non-zero tie -> Negative (unsure neutral), no hit ->
    Positive (confident neutral), blank text -> Negative."""
    toks = F.split(F.col(text), " ")
    pos = _count_in(toks, POSITIVE_WORDS)
    neg = _count_in(toks, NEGATIVE_WORDS)
    blank = F.length(F.trim(F.col(text))) == 0
    labelled = cleaned.select(
        "post_id",
        F.to_date(F.col(date_col)).alias("date"),
        "community",
        pos.alias("pos_hits"),
        neg.alias("neg_hits"),
        blank.alias("_blank"),
    )
    return labelled.withColumn("sentiment", lexicon_rule(F.col("pos_hits"), F.col("neg_hits"), F.col("_blank"))).drop("_blank")


def lexicon_rule(pos_hits: Column, neg_hits: Column, blank: Column) -> Column:
    """The label that ``lexicon_labels`` gives for counted words."""
    return (
        F.when(blank, "Negative")
        .when(pos_hits > neg_hits, "Positive")
        .when(neg_hits > pos_hits, "Negative")
        .when(pos_hits > 0, "Negative")
        .otherwise("Positive")
    )


def lexicon_sentiment(cleaned: Column) -> Column:
    """The label of one cleaned text."""
    tokens = F.split(cleaned, " ")
    return lexicon_rule(_count_in(tokens, POSITIVE_WORDS), _count_in(tokens, NEGATIVE_WORDS), F.length(F.trim(cleaned)) == 0)


def softmax3(l0: Column, l1: Column, l2: Column) -> tuple[Column, Column, Column]:
    """Softmax of three logits, shifted by their maximum so it never overflows."""
    m = F.greatest(l0, l1, l2)
    e0, e1, e2 = F.exp(l0 - m), F.exp(l1 - m), F.exp(l2 - m)
    s = e0 + e1 + e2
    return e0 / s, e1 / s, e2 / s


def top_class(p0: Column, p1: Column, p2: Column) -> Column:
    """Index of the most probable class, ties to the lowest id."""
    return F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2)


def label_rule(p_neutral: Column, p_positive: Column, p_negative: Column, blank: Column,
               threshold: float = NEUTRAL_THRESHOLD) -> Column:
    """Two labels from three probabilities: Positive/Negative stand; Neutral is
    Positive at ``p_neutral >= threshold`` else Negative; blank text is Negative."""
    top = top_class(p_neutral, p_positive, p_negative)
    return (
        F.when(blank, "Negative")
        .when(top == 1, "Positive")
        .when(top == 2, "Negative")
        .when(p_neutral >= threshold, "Positive")
        .otherwise("Negative")
    )


def probability_labels(labelled: DataFrame, cleaned: DataFrame, text: str = "cleaned_comments") -> DataFrame:
    """Stand-in probabilities: softmax of logits (1, pos_hits, neg_hits), then the rule."""
    blank = cleaned.select("post_id", (F.length(F.trim(F.col(text))) == 0).alias("_blank"))
    p0, p1, p2 = softmax3(F.lit(1.0), F.col("pos_hits").cast("double"), F.col("neg_hits").cast("double"))
    return (
        labelled.join(blank, "post_id")
        .select("post_id", p0.alias("p_neutral"), p1.alias("p_positive"), p2.alias("p_negative"), "_blank")
        .withColumn("label", label_rule(F.col("p_neutral"), F.col("p_positive"), F.col("p_negative"), F.col("_blank")))
        .drop("_blank")
    )


def summarize_counts(counts: DataFrame) -> DataFrame:
    """Add total, ratio (divisor 1 on a zero total) and activity to label counts."""
    total = F.col("count_positive") + F.col("count_negative")
    return counts.withColumns({
        "count_total": total,
    }).withColumns({
        "positive_ratio": F.col("count_positive").cast("double") / F.greatest(F.col("count_total"), F.lit(1)).cast("double"),
        "activity_count": F.col("count_total"),
    })


SUMMARY_COLUMNS = [
    "date", "community", "count_negative", "count_positive", "count_total", "positive_ratio", "activity_count",
]


def daily_summary(labelled: DataFrame, label: str = "sentiment") -> DataFrame:
    """Label counts per (date, community), both counts always present."""
    counts = (
        labelled.where(F.col("date").isNotNull() & F.col("community").isNotNull())
        .groupBy("date", "community")
        .agg(
            F.count_if(F.col(label) == "Negative").alias("count_negative"),
            F.count_if(F.col(label) == "Positive").alias("count_positive"),
        )
    )
    return summarize_counts(counts).select(*SUMMARY_COLUMNS)


def mention_counts(mentions: DataFrame, labelled: DataFrame, label: str = "sentiment") -> DataFrame:
    """Per (ticker, date): posts naming the instrument, and how many are labelled
    positive and negative."""
    return (
        mentions.join(labelled.select("post_id", "date", label), "post_id")
        .groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count_if(F.col(label) == "Positive").alias("count_positive"),
            F.count_if(F.col(label) == "Negative").alias("count_negative"),
        )
    )
