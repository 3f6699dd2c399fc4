"""Near-duplicate documents by SimHash fingerprints.

Each fingerprint is cut into short segments, and the numbers of set bits in them
form a point on a small grid. Flipping one bit moves the point by one step, so
fingerprints that differ in few bits are close by Manhattan distance, which is
never more than the number of differing bits. Both fingerprints of a close pair
reach a grid cell halfway between them: a join on those cells finds every pair,
and the exact number of differing bits decides.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import utf8
from tickermood.llm.components import components

SEED = 42
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
SLICE = 1 << 17


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, unsigned.

    Words are the runs without ASCII white space, A-Z in lower case. A bit is set
    if it is set in over half of the shingles' hashes, repeats included. A text of
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    runs = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes, total, counts = map(xxhash.xxh64_intdigest, runs, repeat(SEED)), len(words) - width + 1, np.zeros((8, 8), np.int64)
    for start in range(0, total, SLICE):
        n = min(SLICE, total - start)
        columns = np.fromiter(hashes, np.uint64, n).astype("<u8", copy=False).view(np.uint8).reshape(n, 8)
        counts += np.stack([np.bincount(columns[:, i], minlength=256) for i in range(8)]) @ BITS
    return int.from_bytes(np.packbits(2 * counts > total, axis=1, bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, the SimHash as a signed 64-bit number; a null text has 0."""

    @F.pandas_udf("long")
    def simhash(column: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in column], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", simhash(utf8(text)))


def grid_cell(bits: Column, segments: int) -> Column:
    """Set bits per segment, packed into one number."""
    width = 64 // segments
    room = width.bit_length()
    cell = F.lit(0).cast("long")
    for i in range(segments):
        count = F.bit_count(F.shiftrightunsigned(bits, i * width).bitwiseAND(F.lit((1 << width) - 1)))
        cell = cell + F.shiftleft(count.cast("long"), i * room)
    return cell


def manhattan(a: str, b: str, segments: int) -> Column:
    room = (64 // segments).bit_length()
    part = lambda c, i: F.shiftrightunsigned(F.col(c), i * room).bitwiseAND(F.lit((1 << room) - 1))
    return sum((F.abs(part(a, i) - part(b, i)) for i in range(segments)), F.lit(0))


def close_pairs(fingerprints: DataFrame, max_bits: int, segments: int = 16) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values in ``fingerprints(fingerprint)`` that
    differ in at most ``max_bits`` bits, each with a < b.

    More segments make the cells smaller, with more of them to visit.
    """
    width = 64 // segments
    room = width.bit_length()
    steps = [sign << (i * room) for i in range(segments) for sign in (1, -1)]
    here = fingerprints.select("fingerprint", grid_cell(F.col("fingerprint"), segments).alias("cell"))
    reached = here.select("fingerprint", "cell", F.col("cell").alias("meeting"))
    for _ in range((max_bits + 1) // 2):
        reached = reached.select("fingerprint", "cell", F.explode(F.array(F.col("meeting"), *(F.col("meeting") + s for s in steps))).alias("meeting"))
    if max_bits > 2:
        reached = reached.distinct()
    a = reached.select(F.col("fingerprint").alias("a"), F.col("cell").alias("cell_a"), "meeting")
    b = reached.select(F.col("fingerprint").alias("b"), F.col("cell").alias("cell_b"), "meeting")
    apart = manhattan("cell_a", "cell_b", segments)
    via = manhattan("cell_a", "meeting", segments) + manhattan("cell_b", "meeting", segments)
    pairs = a.join(b, "meeting").where(
        (F.col("a") < F.col("b"))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        & (apart <= max_bits) & (via == apart))
    return pairs.select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2, segments: int = 16) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints are linked at ``max_bits`` or fewer differing bits, and
    ``component_id`` is the smallest key reachable by links. Documents without
    words, null ones included, share fingerprint zero and are linked like others.
    Rows with equal fingerprints are one point of the search, however many they
    are. Other columns of ``docs`` are ignored.
    """
    marked = with_fingerprint(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), shingle, "_text").select("_key", "fingerprint").checkpoint()
    points = marked.groupBy("fingerprint").agg(F.min("_key").alias("first")).checkpoint()
    found = components(close_pairs(points, max_bits, segments))
    group = points.join(found, F.col("fingerprint") == F.col("node"), "left")
    group = group.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")).checkpoint()
    smallest = group.groupBy("group").agg(F.min("first").alias("component_id"))
    named = group.join(smallest, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


def as_hex(number: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))
