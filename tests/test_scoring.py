import math

import pytest
from pyspark.sql import functions as F

from tickermood.operators import scoring
from tickermood.operators import sentiment as S
from tickermood.plans import common as C
from tickermood.plans import forum
from tickermood.sources.tables import read_table


@pytest.fixture(scope="module")
def model(spark, odd):
    """The stored model's tables, and the same model in plain Python."""
    pieces, units = (read_table(spark, odd, name) for name in ("scorer_pieces", "scorer_units"))
    known = {r["piece"]: r["embedding"] for r in pieces.collect()}
    layers = {name: sorted((r["position"], r["bias"], r["weights"]) for r in units.where(F.col("layer") == name).collect()) for name in ("hidden", "output")}
    return pieces, units, known, layers


def plain_pieces(word, known):
    if len(word) > 100:
        return ["[UNK]"]
    cut, start = [], 0
    while start < len(word):
        fits = [p for end in range(len(word), start, -1) if (p := "##" * (start > 0) + word[start:end]) in known]
        if not fits:
            return ["[UNK]"]
        cut.append(fits[0])
        start += len(fits[0]) - 2 * (start > 0)
    return cut


def plain_scores(text, known, layers):
    tokens = ["[CLS]", *[p for w in text.split() for p in plain_pieces(w, known)][:510], "[SEP]"]
    values = [sum(x) / len(tokens) for x in zip(*(known[t] for t in tokens))]
    hidden = [max(0.0, bias + sum(w * x for w, x in zip(weights, values))) for _, bias, weights in layers["hidden"]]
    out = [bias + sum(w * h for w, h in zip(weights, hidden)) for _, bias, weights in layers["output"]]
    total = sum(math.exp(o - max(out)) for o in out)
    return len(tokens), [math.exp(o - max(out)) / total for o in out]


def compare(rows, texts, model):
    assert len(rows) == len(texts)
    for r in rows:
        text, p = texts[r["post_id"]], [r["p_neutral"], r["p_positive"], r["p_negative"]]
        if not (text or "").strip():
            assert (r["n_tokens"], r["top_class"], r["label"], p) == (0, None, "Negative", [None] * 3)
            continue
        tokens, want = plain_scores(text, *model[2:])
        assert r["n_tokens"] == tokens and p == pytest.approx(want, abs=1e-9)
        top = max(range(3), key=want.__getitem__)
        assert r["top_class"] == S.CLASSES[top]
        assert r["label"] == (S.CLASSES[top] if top else "Positive" if want[0] >= 0.65 else "Negative")


def test_posts_get_the_scores_of_the_plain_model(spark, odd, model):
    texts = {r["post_id"]: r["cleaned_comments"] for r in S.clean_posts(C.raw_posts(spark, odd)).collect()}
    compare(forum.model_sentiment_scores(spark, odd).collect(), texts, model)


def test_unusual_texts(spark, model):
    known = model[2]
    begins = next(p for p in known if len(p) > 3 and p[0].isalpha())
    texts = dict(enumerate(["", None, "   ", "rally", "q" * 101, begins + "é", begins + begins, "rally " * 600, "rallying " * 509 + "crash crash crash", "crash  crash", "[UNK]", "##s"]))
    rows = spark.createDataFrame(list(texts.items()), "post_id long, cleaned_comments string")
    compare(scoring.model_scores(rows, *model[:2]).collect(), texts, model)


def test_no_texts(spark, model):
    assert scoring.model_scores(spark.createDataFrame([], "post_id long, cleaned_comments string"), *model[:2]).collect() == []
