from plain_cleaning import py_normalize, py_tokens
from pyspark.sql import functions as F

from tickermood.functions import text as X

_PY_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")
    return [r[0] for r in df.orderBy("id").select(fn(F.col("t"))).collect()]


def test_stopword_list_has_153_entries(spark):
    words = X.english_stopwords()
    assert len(words) == 153 and len(set(words)) == 153
    for w in ["not", "up", "down", "d", "wouldn", "ma"]:
        assert w in words
    for w in ["cannot", "could", "ought", "would"]:
        assert w not in words


def test_normalize_examples(spark):
    got = run(spark, ["Buy STEEL now!! https://x.co/a?b=1", "awwww, Q3 +12.5%", None, "!!!"], X.normalize_text)
    assert got == ["buy steel now   ", "a q3  12 5 ", "", "   "]


def test_clean_examples(spark):
    cases = {
        "Buy STEEL now!! https://x.co/a?b=1": "buy steel",
        "It's not going up. Don't sell": "going sell",
        "awwww, Q3 +12.5%": "q3 12 5",
        "café would rally rally": "caf would rally rally",
        "I cannot, gonna hold": "gon na hold",
        "!!!": "",
    }
    assert run(spark, list(cases), X.clean_text) == list(cases.values())
    assert run(spark, [None], X.clean_text) == [""]


def test_url_then_no_break_space_keeps_word(spark):
    assert run(spark, ["see http://x.y/z rally now"], X.clean_text) == ["see rally"]


def test_unicode_whitespace_class_matches_python(spark):
    # Every character Python treats as white space survives the symbol rule.
    text = "a" + _PY_WS + "b"
    got = run(spark, [text], X.normalize_text)[0]
    assert got == py_normalize(text)


def test_matches_python_rules_on_odd_posts(spark, odd):
    import pandas as pd

    posts = pd.read_parquet(f"{odd}/forum_posts.parquet", columns=["title", "body"])
    values = list(posts["title"]) + list(posts["body"])
    got = run(spark, values, X.normalize_text)
    want = [py_normalize(v) for v in values]
    # Lower-casing differs between Java and Python only for a few special letters.
    mismatch = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not mismatch, mismatch[:2]
    stop = set(X.english_stopwords())
    cleaned = run(spark, values, X.clean_text)
    assert cleaned == [" ".join(t for t in py_tokens(w) if t not in stop) for w in want]
