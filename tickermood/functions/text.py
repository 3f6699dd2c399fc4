"""Text cleaning of post titles, bodies and comments as native Spark expressions.

The first rule lower-cases, deletes URLs and blanks every character that is not
an ASCII letter, digit or white space. The second tokenises, drops English stop
words and re-joins with single spaces, keeping order and repeats.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, functions as F

# Unicode white space as Python's ``str.isspace`` sees it: Java's ``\s`` misses the
# information separators, NEL and the Unicode space separators (no-break space etc.).
WHITESPACE_CLASS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z} "
WS = f"[{WHITESPACE_CLASS}]"
NON_WS = f"[^{WHITESPACE_CLASS}]"

# A URL is "http" or "www" plus the run of non-space characters after it,
# wherever it starts, even inside a word.
URL_PATTERN = f"http{NON_WS}+|www{NON_WS}+"
SYMBOL_PATTERN = f"[^a-zA-Z0-9{WHITESPACE_CLASS}]"

# Contractions the English word tokenizer splits after their third letter.
SPLIT_AFTER_THIRD = ["cannot", "gimme", "gonna", "gotta", "lemme", "wanna"]

# The English stop-word list used for cleaning is Spark's English list without
# entries holding an apostrophe and without these four ...
STOPWORDS_DROPPED = ["cannot", "could", "ought", "would"]
# ... plus these contraction fragments, giving the common 153-word English list.
STOPWORDS_ADDED = [
    "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "couldn", "didn", "doesn",
    "hadn", "hasn", "haven", "isn", "ma", "mightn", "mustn", "needn", "shan",
    "shouldn", "wasn", "weren", "won", "wouldn",
]


@lru_cache(maxsize=1)
def english_stopwords() -> tuple[str, ...]:
    """The 153 apostrophe-free English stop words, derived from Spark's own list."""
    from pyspark.ml.feature import StopWordsRemover

    base = [w for w in StopWordsRemover.loadDefaultStopWords("english") if "'" not in w]
    words = [w for w in base if w not in STOPWORDS_DROPPED]
    for w in STOPWORDS_ADDED:
        if w not in words:
            words.append(w)
    return tuple(words)


def normalize_text(c: Column) -> Column:
    """Lower-case (full Unicode mapping), drop URLs, blank other symbols; NULL -> ''."""
    lowered = F.lower(F.coalesce(c, F.lit("")))
    no_urls = F.regexp_replace(lowered, URL_PATTERN, "")
    return F.regexp_replace(no_urls, SYMBOL_PATTERN, " ")


def tokens(c: Column) -> Column:
    """Maximal runs of non-white-space, with the six contractions split."""
    raw = F.filter(F.split(c, f"{WS}+"), lambda t: t != "")
    split_words = F.array(*[F.lit(w) for w in SPLIT_AFTER_THIRD])
    return F.flatten(
        F.transform(
            raw,
            lambda t: F.when(
                F.array_contains(split_words, t),
                F.array(F.substring(t, 1, 3), F.substring(t, 4, 100)),
            ).otherwise(F.array(t)),
        )
    )


def remove_stopwords(c: Column, stopwords=None) -> Column:
    """Tokenise, drop stop words, join the rest with single spaces ('' if none)."""
    words = list(stopwords if stopwords is not None else english_stopwords())
    # A literal IN list becomes a hash-set lookup, not a scan of the list per token.
    kept = F.filter(tokens(c), lambda t: ~t.isin(words))
    return F.array_join(kept, " ")


def clean_text(c: Column, stopwords=None) -> Column:
    """Both cleaning rules in order."""
    return remove_stopwords(normalize_text(c), stopwords)


def word_pattern() -> str:
    """Separator between words: anything that is not a Unicode letter or digit."""
    return r"[^\p{L}\p{N}]+"


def lower_words(c: Column) -> Column:
    """Distinct lower-cased words (maximal runs of Unicode letters and digits)."""
    parts = F.filter(F.split(c, word_pattern()), lambda t: t != "")
    return F.array_distinct(F.transform(parts, lambda t: F.lower(t)))
