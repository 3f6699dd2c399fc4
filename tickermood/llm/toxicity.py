"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up words, so it can't tell an insult aimed at someone from the
same word in a harmless sentence. A factorization machine also has a short vector
for each term, and the products of these vectors weigh every pair of terms that
occur together. Terms are the words of a text and their first letters, which also
stand for a stem's other endings.

The model is fitted on a bounded sample of labelled texts; scoring reads every
text whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import text_or_empty

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE = 3000
#: A term must occur in so many sampled texts, and unevenly between the classes by
#: so many standard deviations, to be part of the model; at most so many are.
SEEN, UNEVEN, TERMS = 4, 4.0, 4096
#: The most frequent of the other terms are tried in pairs. There are many, so a pair must be more uneven to count.
PAIRED, PAIR_UNEVEN = 2048, 7.0
THRESHOLD = 0.7


def terms(text: str) -> set[int]:
    """Hashes of the different words and stems in a text."""
    words = set(WORD.findall(text.lower()))
    stems = {w[:n] + "-" for n in STEMS for w in words if len(w) > n}
    return set(map(xxhash.xxh64_intdigest, words | stems))


@dataclass
class Machine:
    """Weights by term: one number and one short vector for each."""

    bias: float
    place: dict[int, int]
    weight: np.ndarray
    vector: np.ndarray

    def score(self, text: str) -> float:
        at = [self.place[t] for t in terms(text) & self.place.keys()]
        v = self.vector[at]
        pairs = (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum() / 2
        return float(logistic(self.bias + self.weight[at].sum() + pairs))


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def unevenness(in_toxic: np.ndarray, seen: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """By how many standard deviations the classes differ in how many texts have something."""
    n, m = labels.sum(), len(labels) - labels.sum()
    share = seen / len(labels)
    return np.abs(in_toxic / n - (seen - in_toxic) / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)


def choose_terms(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms that occur most unevenly between the classes, and those that do so only
    together with another one."""
    found, at = np.unique(np.concatenate(rows), return_inverse=True)
    toxic = np.repeat(labels, [len(r) for r in rows])
    seen = np.bincount(at, minlength=len(found))
    apart = unevenness(np.bincount(at, toxic, len(found)), seen, labels)
    known = np.flatnonzero((seen >= SEEN) & (apart >= UNEVEN))
    known = known[np.argsort(-apart[known], kind="stable")[:TERMS]]
    even = np.flatnonzero((seen >= SEEN) & (apart < UNEVEN))
    even = even[np.argsort(-seen[even], kind="stable")[:PAIRED]]
    there = presence(rows, found[even])
    in_toxic, strongest = there[labels == 1], np.zeros(len(even))
    for start in range(0, len(even), 128):  # all pairs at once would take much memory
        some = slice(start, start + 128)
        pairs = unevenness(in_toxic[:, some].T @ in_toxic, there[:, some].T @ there, labels)
        pairs[np.arange(len(pairs)), np.arange(len(pairs)) + start] = 0
        strongest[some] = pairs.max(axis=1)
    return found[np.sort(np.concatenate([known, even[strongest >= PAIR_UNEVEN]]))]


def presence(rows: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """Which of the ``chosen`` terms each text has, as 0 and 1."""
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for i, r in enumerate(rows):
        x[i, np.flatnonzero(np.isin(chosen, r, assume_unique=True))] = 1
    return x


def fit(rows: list[np.ndarray], labels: np.ndarray, prior: float, factors: int = 8, steps: int = 1500, batch: int = 256, rate: float = 0.05, seed: int = 7) -> Machine:
    """A machine for ``rows`` of hashed terms with 0/1 ``labels``, by AdaGrad on the
    log loss. ``prior`` is the share of label 1 among all labelled texts."""
    chosen, rng = choose_terms(rows, labels), np.random.default_rng(seed)
    x = presence(rows, chosen)
    labels = labels.astype(np.float32)
    b, w, v = np.zeros(1, np.float32), np.zeros(len(chosen), np.float32), rng.normal(0, 0.01, (len(chosen), factors)).astype(np.float32)
    past = [np.full_like(p, 1e-6) for p in (b, w, v)]
    for _ in range(-(-steps * batch // len(rows))):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            k = order[start : start + batch]
            xv = x[k] @ v
            score = b[0] + x[k] @ w + (xv**2 - x[k] @ v**2).sum(axis=1) / 2
            off = (logistic(score) - labels[k]) / len(k)
            slope = x[k].T @ off
            slopes = np.array([off.sum()]), slope + 1e-6 * w, x[k].T @ (off[:, None] * xv) - slope[:, None] * v + 1e-5 * v
            for p, g, s in zip((b, w, v), slopes, past, strict=True):
                s += g**2
                p -= rate * g / np.sqrt(s)
    sampled = labels.mean()
    bias = b[0] + np.log(prior / (1 - prior)) - np.log(sampled / (1 - sampled))
    return Machine(float(bias), {int(t): i for i, t in enumerate(chosen)}, w, v)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Machine:
    """Fit on up to ``sample`` labelled texts of each class, chosen by a hash of the key.

    Null labels are left out, and of several labels for a key the highest counts.
    Without texts of both classes the machine gives every text the one label's share.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_label"))
    count = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    order = F.xxhash64("_key")
    chosen = known.where("_label = 1").orderBy(order, "_key").limit(sample).union(
        known.where("_label = 0").orderBy(order, "_key").limit(sample))

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.fromiter(terms(t), np.uint64).view(np.int64) for t in texts], dtype=object)

    texts = docs.select(F.col(key).alias("_key"), text_or_empty(text).alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_key").select("_key", "_label", hashed("_text").alias("terms")).toArrow().sort_by("_key")
    labelled = rows["_label"].to_numpy().astype(float)
    prior = count.get(1, 0) / max(1, sum(count.values()))
    if len(np.unique(labelled)) < 2:
        return Machine(float(np.log((prior + 1e-9) / (1 - prior + 1e-9))), {}, np.zeros(0), np.zeros((0, 1)))
    return fit([t.values.to_numpy().view(np.uint64) for t in rows["terms"]], labelled, prior)


def score(machine: Machine, text: str = "text") -> Column:
    """How likely each text is toxic, from 0 to 1.

    A null text is scored like an empty one, by how common toxic texts are.
    """

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([machine.score(t) for t in texts], dtype="float64")

    return scores(text_or_empty(text))


def with_toxicity(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 from ``THRESHOLD`` on."""
    return docs.withColumn("score", score(machine, text)).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
