"""Byte-level BPE as a streaming transducer with a bounded lookahead.

The merge list alone decides how many bytes behind a token can still change it.
:func:`sufficient_lookahead` computes that number, so a run of text without any
break is encoded through a sliding window: tokens that end at least that far
before the window's end are final and leave at once. Ordinary words are shorter
than the window and are merged whole. Decoding feeds the tokens' bytes to an
incremental UTF-8 state machine that keeps at most one unfinished character.

The vocabulary file is the JSON of a byte-level BPE tokenizer: vocabulary, merge
list and added tokens. Added tokens in a text become their own ids.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickermood.llm.common import utf8

#: How byte-level vocabularies cut text before merging: contractions, then words,
#: numbers and symbols with the space before them, then white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space and the text behind it. No piece goes on from other text into white
#: space, so these can be encoded one by one and remembered whole.
UNITS = re.compile(r"\s*\S+|\s+")
BREAK = regex.compile(r"(?<=\S)\s")
#: White space to ``re``, but symbols to tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")
CHUNK = 1 << 16
#: White space that the compiled encoder can't take in one run (its regex engine
#: keeps a stack entry for each character).
LONG_SPACE = re.compile(r"\s{10000}")
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], size: dict[int, int]) -> int:
    """Bytes after a token that settle it, for merges ``(left, right, merged)`` in
    order of priority.

    A merge is prevented only from the right by an earlier merge that takes the
    last part of its right operand, which in turn needs its own right operand.
    The longest such chain, in bytes, bounds what any decision can depend on.
    """
    last_part: dict[int, int] = {}
    reach: dict[int, int] = {}  # by left operand: bytes behind it that its merges may need
    for left, right, merged in merges:
        needed, part = 0, right
        while part is not None:
            needed = max(needed, reach.get(part, 0))
            part = last_part.get(part)
        reach[left] = max(reach.get(left, 0), size[right] + needed)
        last_part.setdefault(merged, right)
    return max(reach.values(), default=0)


class Words(dict):
    """Encoded ids of the strings met so far, as packed 32-bit integers."""

    LIMIT = 500_000

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = b"".join(self.encode(word))
        if len(word) <= 64:
            self[word] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in vocab.items()}
        self.bytes |= {i: t.encode() for t, i in self.added.items()}
        self.single = {b[0]: i for i, b in self.bytes.items() if len(b) == 1}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.merges = {(a, b): (rank, ab) for rank, (a, b, ab) in enumerate(merges)}
        self.ranks = {pair: rank for pair, (rank, _) in self.merges.items()}
        self.merged = [ab for *_, ab in merges]
        self.lookahead = sufficient_lookahead(merges, {i: len(b) for i, b in self.bytes.items()})
        self.window = self.lookahead + max(1024, *map(len, self.bytes.values()))
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.pieces = Words(self.encode_piece)
        self.units = Words(lambda unit: map(self.pieces.__getitem__, PIECES.findall(unit)))

    def merge(self, run: bytes) -> list[int]:
        """All merges within ``run``, best priority first, leftmost first."""
        ids = [self.single[b] for b in run]
        get = self.ranks.get
        ranks = [get(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = get((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = get((ids[i], ids[i + 1]), NEVER)
        return ids

    def merge_run(self, run: bytes) -> list[int]:
        """The same for a long run: every place of the best pair in one pass, since no
        merge makes a pair of better priority than its own."""
        ids = [self.single[b] for b in run]
        get = self.ranks.get
        ranks = [get(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            merged, i = self.merged[best], ranks.index(best)
            while i >= 0:
                ids[i : i + 2] = [merged]
                del ranks[i]
                if i:
                    ranks[i - 1] = get((ids[i - 1], merged), NEVER)
                if i < len(ranks):
                    ranks[i] = get((merged, ids[i + 1]), NEVER)
                try:
                    i = ranks.index(best, i)
                except ValueError:
                    i = -1
        return ids

    def encode_piece(self, piece: str) -> Iterator[bytes]:
        """Packed ids of one piece, leaving as soon as they are final."""
        run, start = piece.encode(), 0
        if len(run) <= 256:
            yield array("I", self.merge(run)).tobytes()
            return
        while len(run) - start > self.window:
            end, out = start + self.window, []
            settled = end - self.lookahead
            for i in self.merge_run(run[start:end]):
                if start + len(self.bytes[i]) > settled:
                    break
                out.append(i)
                start += len(self.bytes[i])
            yield array("I", out).tobytes()
        yield array("I", self.merge_run(run[start:])).tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """Packed little-endian 32-bit ids of ``text``, a bounded chunk at a time."""
        for k, part in enumerate(self.split_added.split(text) if self.split_added else [text]):
            if k % 2:
                yield array("I", [self.added[part]]).tobytes()
                continue
            known, cuts = (self.pieces, PIECES) if SEPARATORS.search(part) else (self.units, UNITS)
            start = 0
            while start < len(part):
                cut = BREAK.search(part, start + CHUNK) if len(part) - start > CHUNK else None
                end = cut.start() if cut else len(part)
                yield b"".join(map(known.__getitem__, cuts.findall(part[start:end])))
                start = end

    @functools.cached_property
    def compiled(self) -> tiktoken.Encoding:
        """The same merges and added tokens in a compiled encoder. Its ids are
        places in the merge list, so only the number of tokens is of use."""
        order = {self.bytes[i]: place for place, i in enumerate([*self.single.values(), *self.merged])}
        added = {token: len(order) + k for k, token in enumerate(self.added)}
        return tiktoken.Encoding("merges", pat_str=PIECES.pattern, mergeable_ranks=order, special_tokens=added)

    def count(self, text: str) -> int:
        """Number of tokens in ``text``, where the tokens themselves aren't needed."""
        if LONG_SPACE.search(text):
            return sum(map(len, self.encode(text))) // 4
        return len(self.compiled.encode_to_numpy(text, allowed_special="all"))

    def decode(self, packed: Iterator[bytes]) -> Iterator[str]:
        """Text of packed ids, each character as soon as its last byte is there."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in packed:
            ids = array("I")
            ids.frombytes(chunk)
            yield state.decode(b"".join(map(self.bytes.__getitem__, ids)))
        yield state.decode(b"", final=True)


@functools.cache
def load(path: str) -> ByteBpe:
    """One encoder for each Python worker."""
    return ByteBpe(path)


def texts(column: pd.Series) -> Iterator[str]:
    return (b.decode("utf-8", "replace") for b in column)


def with_round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` to each row.

    The digests cover the ids as little-endian 32-bit integers and the UTF-8 text
    decoded from them. A null text counts as empty: no tokens, digests of nothing.
    """
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"

    @F.pandas_udf(schema)
    def encoded(column: pd.Series) -> pd.DataFrame:
        bpe, rows = load(vocabulary), []
        for value in texts(column):
            ids, back, n = hashlib.sha256(), hashlib.sha256(), 0

            def passed(chunks):
                nonlocal n
                for chunk in chunks:
                    n += len(chunk) // 4
                    ids.update(chunk)
                    yield chunk

            for piece in bpe.decode(passed(bpe.encode(value))):
                back.update(piece.encode())
            rows.append((n, ids.hexdigest(), back.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("_bpe", encoded(utf8(text))).withColumns(
        {c: F.col(f"_bpe.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop("_bpe")


def with_token_ids(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each text in order; empty for a null text."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ids(column: pd.Series) -> pd.Series:
        bpe = load(vocabulary)
        return pd.Series([array("i", b"".join(bpe.encode(value))) for value in texts(column)], dtype=object)

    return docs.withColumn("token_ids", ids(utf8(text)))


def with_token_count(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the encoded length of each text."""

    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        bpe = load(vocabulary)
        return pd.Series([bpe.count(value) for value in texts(column)], dtype="int64")

    return docs.withColumn("n_tokens", count(utf8(text)))
