"""The cleaning rules character by character, to compare Spark's expressions with."""

from tickermood.functions import text as X


def py_normalize(text):
    """Lower case; a link goes up to the next white space; what is neither an ASCII
    letter or digit nor white space becomes a space."""
    text, kept, at = text.lower() if isinstance(text, str) else "", [], 0
    while at < len(text):
        rest = next((text[at + len(p):] for p in ("http", "www") if text.startswith(p, at)), "")
        if rest and not rest[0].isspace():
            while at < len(text) and not text[at].isspace():
                at += 1
            continue
        c = text[at]
        kept.append(c if c.isspace() or (c.isascii() and c.isalnum()) else " ")
        at += 1
    return "".join(kept)


def py_tokens(text):
    """Words, with the joined forms that the tokeniser parts cut after three letters."""
    cut = lambda w: (w[:3], w[3:]) if w in X.SPLIT_AFTER_THIRD else (w,)
    return [part for word in text.split() for part in cut(word)]
