"""Licence notices in documents, recognised by conditional compression.

A notice compresses far better when the compressor has just read the same wording.
The text around each word that hints at a licence is therefore compressed alone and
with the notices of each licence as raw Zstandard dictionary. Licences are then tried
in the order of the bytes they save, until one's wording is confirmed word by word
or none is left that saves any. The licence's name and version must be there; a
small share of the other words may differ.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import text_or_empty
from tickermood.llm.license_texts import LICENSES, SHORT, License

#: Wording that every notice has somewhere.
HINT = re.compile(r"licen[sc]e|rights|permission|redistribut|public domain|under (?:the )?(?:terms|[al]?gpl|cc|mit|bsd|apache|mpl|epl)", re.IGNORECASE)
VERSION = r"(?i:version|v\.?) ?\d(?:\.\d+)?(?![\d])"
#: A version behind a name, as in "GPLv3", "Apache-2.0" and "License, Version 2.0".
NAME_VERSION = r"(?:,?[- ]?(?i:version|v\.?)?[- ]?\d(?:\.\d+)?(?!\d))?"
NUMBER = re.compile(r"\d(?:\.\d+)?")
#: Share of a notice's words that may differ.
DIFFERENT = 0.15
#: The strongest match search, as short notices save few bytes.
LEVEL = 19
FOUND = "array<struct<license string, start_at int, end_at int, bytes_saved int, missing array<string>, added array<string>>>"


@dataclass(frozen=True)
class Notices:
    """Wordings of one licence that are alike in length, longest first."""

    license: License
    token: re.Pattern
    wordings: tuple[tuple[str, ...], ...]
    compressor: zstandard.ZstdCompressor


def words_of(token: re.Pattern, text: str, start: int, end: int) -> list[tuple[str, re.Match]]:
    """The words from ``start`` to ``end``; names read as §, versions as #."""
    mark = {"name": "§", "version": "#"}
    return [(mark.get(m.lastgroup) or m[0].lower(), m) for m in token.finditer(text, start, end)]


def notices(license: License, texts: tuple[str, ...]) -> Notices:
    named = f"(?P<name>\\b(?:{license.named}){NAME_VERSION if license.versions else ''}\\b)|" if license.named else ""
    token = re.compile(rf"{named}(?P<version>\b{VERSION})|\w+")
    texts = tuple(t.replace("§", license.example).replace("#", "version 3") for t in texts)
    wordings = tuple(tuple(w for w, _ in words_of(token, t, 0, len(t))) for t in texts)
    dictionary = zstandard.ZstdCompressionDict("\n".join([license.id, *texts]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return Notices(license, token, wordings, zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))


@functools.cache
def known_notices() -> tuple[tuple[int, tuple[Notices, ...]], ...]:
    """Long notices, then short ones, each with the characters around a hint that may belong to one."""
    long = [notices(li, li.texts) for li in LICENSES if li.texts]
    short = [notices(li, SHORT) for li in LICENSES if li.named]
    longest = [max(len(t) for li in LICENSES for t in li.texts), max(map(len, SHORT)) + max(len(li.example) for li in LICENSES)]
    brief = [n for n in long if max(map(len, n.license.texts)) < longest[1]]
    return (int(longest[0] * (1 + DIFFERENT)), tuple(n for n in long if n not in brief)), (longest[1], (*short, *brief))


@functools.cache
def plain_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


def align(wanted: tuple[str, ...], there: list[str]) -> tuple[int, int, list[str], list[str]] | None:
    """Where the wording is within ``there`` and how it differs, if it is."""
    slack = int(DIFFERENT * len(wanted))
    if (Counter(wanted) - Counter(there)).total() > slack:
        return None
    core = SequenceMatcher(None, wanted, there, autojunk=False).find_longest_match()
    first = max(0, core.b - core.a - slack)
    there = there[first : core.b - core.a + len(wanted) + slack]
    steps = [s for s in SequenceMatcher(None, wanted, there, autojunk=False).get_opcodes() if s[0] != "equal"]
    inner = [s for s in steps if s[0] != "insert" or 0 < s[1] < len(wanted)]
    missing, added = [w for _, a, b, *_ in inner for w in wanted[a:b]], [w for *_, a, b in inner for w in there[a:b]]
    if not core.size or max(len(missing), len(added)) > slack or {"§", "#"} & {*missing}:
        return None
    before = next((s[4] for s in steps if s[0] == "insert" and s[1] == 0), 0)
    after = next((s[3] for s in steps if s[0] == "insert" and s[1] == len(wanted)), len(there))
    return first + before, first + after - 1, missing, added


def confirm(known: Notices, text: str, start: int, end: int) -> tuple | None:
    """``(license, start, end, missing words, added words)`` of a notice from ``start`` to ``end``."""
    if all("§" in w for w in known.wordings) and not re.search(known.license.named, text[start:end]):
        return None
    words = words_of(known.token, text, start, end)
    for wanted in known.wordings:
        if at := align(wanted, [w for w, _ in words]):
            i, j, missing, added = at
            marked = [m[0] for w, m in words[i : j + 1] if w in "§#"]
            number = next((n[0] for m in reversed(marked) if (n := NUMBER.search(m))), None) if known.license.versions else None
            return known.license.id + (f"-{float(number):.1f}" if number else ""), words[i][1].start(), words[j][1].end(), missing, added
    return None


def best_notice(known: tuple[Notices, ...], text: str, start: int, end: int) -> tuple | None:
    """The confirmed notice that saves most bytes: ``(license, start, end, bytes saved, missing, added)``."""
    raw = text[start:end].encode()
    alone = len(plain_compressor().compress(raw))
    saved = [(alone - len(n.compressor.compress(raw)), i) for i, n in enumerate(known)]
    for gain, i in sorted(saved, key=lambda s: (-s[0], s[1])):
        if gain > 0 and (notice := confirm(known[i], text, start, end)):
            return *notice[:3], gain, *notice[3:]
    return None


def search(known: tuple[Notices, ...], text: str, hints: list[int], reach: int, low: int, high: int) -> list[tuple]:
    """Notices between ``low`` and ``high``, where ``hints`` are. Those within ``reach`` of one share its stretch of text."""
    found, at = [], 0
    while at < len(hints):
        last = bisect_right(hints, hints[at] + reach) - 1
        parts = [(hints[at : last + 1], low, high)]
        while parts:
            near, a, b = parts.pop()
            if near and (notice := best_notice(known, text, max(a, near[0] - reach), min(b, near[-1] + reach))):
                found.append(notice)
                low = max(low, notice[2])
                parts += [([h for h in near if h < notice[1]], a, notice[1]), ([h for h in near if h >= notice[2]], notice[2], b)]
        at = max(last + 1, bisect_left(hints, low))
    return found


def scan(text: str) -> list[tuple]:
    """``(license, start, end, bytes saved, missing words, added words)`` by place."""
    hints, found = [h.start() for h in HINT.finditer(text)], []
    for reach, known in known_notices():
        ends = [0, *(at for n in found for at in n[1:3]), len(text)]
        for low, high in zip(ends[::2], ends[1::2], strict=True):
            found += search(known, text, hints[bisect_left(hints, low) : bisect_left(hints, high)], reach, low, high)
        found.sort(key=lambda n: n[1])
    return found


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice found: ``(key, license, start_at, end_at, bytes_saved,
    missing, added, exact)``.

    ``license`` has the version if the notice does, as in ``GPL-3.0``. ``missing`` and
    ``added`` are the words in which the notice differs from the known wording, with § for
    the licence's name, and ``exact`` tells that there are none. Null and empty texts, and texts
    without a notice, have no rows; repeated rows are scanned each. Other columns are left out.
    """

    @F.pandas_udf(FOUND)
    def found_in(texts: pd.Series) -> pd.Series:
        names = ("license", "start_at", "end_at", "bytes_saved", "missing", "added")
        return pd.Series([[dict(zip(names, n, strict=True)) for n in scan(t)] for t in texts], dtype=object)

    hinted = docs.select(F.col(key), text_or_empty(text).alias("_text")).where(F.col("_text").rlike(f"(?i){HINT.pattern}"))
    found = hinted.select(key, found_in("_text").alias("_found")).select(key, F.inline("_found"))
    return found.withColumn("exact", (F.size("missing") == 0) & (F.size("added") == 0))
