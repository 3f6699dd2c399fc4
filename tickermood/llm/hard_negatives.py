"""Hard negatives for contrastive training, found with cover trees.

A hard negative scores high against an anchor, though it has another label, but not so high
that it is likely a positive in disguise. Scores are inner products. To search by
them, each vector gets one more component that brings all to the same length: they
then lie on a sphere, where a larger inner product is a smaller angle.

The vectors are dealt out by the reference point they are nearest to, into tiles that
fit into a task, and each tile gets a cover tree: every level halves the angle within which a node's
centre covers the vectors below it. That angle bounds their inner products with an
anchor, so the search takes the most promising nodes first, skips those wholly outside
the wanted scores or below the best ones found, and computes only what is left.

Anchors are searched in blocks. An anchor's own tile comes first, as what it holds
lets most other tiles pass.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a tile, about; tiles of one row each are what Spark deals out.
TILE = 4096
#: Reference points, at most.
PIVOTS = 4096
#: Anchors that every task holds at once, and how many of them go down a tree together.
BLOCK, TOGETHER = 16_384, 1024
#: Fewer vectors than this aren't worth a node of their own.
LEAF = 32
#: Angles are exact to about this.
SLACK = 1e-6


def augmented(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Unit vectors: ``vectors`` with a component that makes each ``reach`` long, scaled."""
    rest = np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) / reach


def angles(units: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centre, -1, 1))


class CoverTree:
    """The vectors of a tile. A node has a centre, the angle around it that covers all
    below, vectors of its own and children, each within half that angle of its centre."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, reach: float):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        units = augmented(vectors, reach)
        self.nodes: list[tuple[np.ndarray, float, np.ndarray, list[int]]] = []
        todo = [(None, np.arange(len(ids)), 0)]
        while todo:
            parent, points, centre = todo.pop()
            away = angles(units[points], units[centre])
            radius, own, children = float(away.max()), points, []
            if len(points) > LEAF and radius > SLACK:
                owner, centres = np.zeros(len(points), int), [centre]
                while away.max() > radius / 2:
                    centres.append(points[away.argmax()])
                    new = angles(units[points], units[centres[-1]])
                    owner[new < away] = len(centres) - 1
                    away = np.minimum(away, new)
                few = np.bincount(owner) < LEAF
                own = points[few[owner]]
                todo += [(len(self.nodes), points[owner == c], centres[c]) for c in np.flatnonzero(~few)]
            if parent is not None:
                self.nodes[parent][3].append(len(self.nodes))
            self.nodes.append((units[centre], radius, own, children))

    def search(self, asked: pd.DataFrame, k: int, reach: float) -> pd.DataFrame:
        """The ``k`` best vectors for each row of ``asked``: another id, a label that is the
        anchor's or not as ``same`` says, and a hundred times the score within ``low`` and ``high``."""
        wanted = np.stack(asked["vector"])
        length = np.linalg.norm(wanted, axis=1)
        units = np.column_stack([wanted / np.where(length > 0, length, 1)[:, None], np.zeros(len(wanted))])
        anchor, label, same, low, high = (asked[c].to_numpy() for c in ("anchor", "label", "same", "low", "high"))
        score, found = np.full((len(asked), k), -np.inf), np.full((len(asked), k), np.iinfo(np.int64).max)

        def promising(rows: np.ndarray, node: int) -> tuple:
            centre, radius, _, _ = self.nodes[node]
            away = angles(units[rows], centre)
            top, bottom = (100 * reach * length[rows] * np.cos(np.clip(a, 0, math.pi)) for a in (away - radius - SLACK, away + radius + SLACK))
            there = (top >= np.maximum(low[rows], 100 * score[rows, -1])) & (bottom <= high[rows])
            return -top[there].max(initial=-np.inf), node, rows[there]

        heap = [promising(np.arange(len(asked)), 0)]
        while heap:
            _, node, rows = heapq.heappop(heap)
            _, _, rows = promising(rows, node)  # what was found since may rule it out
            if not len(rows):
                continue
            _, _, own, children = self.nodes[node]
            if len(own):
                at = wanted[rows] @ self.vectors[own].T
                fits = (100 * at >= np.maximum(low[rows], 100 * score[rows, -1])[:, None]) & (100 * at <= high[rows, None])
                fits &= ((self.labels[own] == label[rows, None]) == same[rows, None]) & (self.ids[own] != anchor[rows, None])
                some = fits.any(axis=1)
                rows_, at = rows[some], np.where(fits, at, -np.inf)[some]
                ids = np.column_stack([found[rows_], np.broadcast_to(self.ids[own], at.shape)])
                at = np.column_stack([score[rows_], at])
                best = np.lexsort((ids, -at))[:, :k]
                found[rows_], score[rows_] = np.take_along_axis(ids, best, 1), np.take_along_axis(at, best, 1)
            for child in children:
                if len((entry := promising(rows, child))[2]):
                    heapq.heappush(heap, entry)
        row, place = np.nonzero(np.isfinite(score))
        return pd.DataFrame({"query": asked["query"].to_numpy()[row], "id": found[row, place], "score": score[row, place]})


def with_tile(rows: DataFrame, reach: float, total: int) -> DataFrame:
    """Add the ``size`` of each vector and its ``tile``: vectors of one size near the
    same reference point, at random where these are too many for one."""
    order = F.xxhash64("id")
    sample = rows.orderBy(order, "id").limit(min(PIVOTS, -(-total // TILE))).select("vector").collect()
    pivots: dict[int, list] = {}
    for r in sample:
        pivots.setdefault(len(r["vector"]), []).append(r["vector"])
    units = {size: augmented(np.array(some), reach) for size, some in pivots.items()}

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), np.int32)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            if size in units:
                some = np.flatnonzero(sizes == size)
                out[some] = (augmented(np.stack(vectors.iloc[some]), reach) @ units[size].T).argmax(axis=1)
        return pd.Series(out)

    rows = rows.withColumns({"size": F.size("vector"), "cell": nearest("vector")}).checkpoint()
    parts = rows.groupBy("size", "cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    return rows.join(F.broadcast(parts), ["size", "cell"]).withColumn("tile", F.xxhash64("size", "cell", F.pmod(order, "parts")))


def search(trees: DataFrame, asked: pd.DataFrame, k: int, reach: float, at_home: bool = False) -> DataFrame:
    """``(query, id, score)`` of the ``k`` best for each row of ``asked``, by score, then id.
    With ``at_home``, only the anchor's own tile is searched."""
    known = trees.sparkSession.sparkContext.broadcast({size: some for size, some in asked.groupby("size")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile, size, tree in batch.itertuples(index=False):
                some = known.value.get(size)
                if some is None:
                    continue
                some, tree = some[some["tile"] == tile] if at_home else some, pickle.loads(tree)
                for start in range(0, len(some), TOGETHER):
                    yield tree.search(some.iloc[start : start + TOGETHER], k, reach)

    found = trees.mapInPandas(run, "query long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def best(trees: DataFrame, asked: pd.DataFrame, k: int, reach: float) -> DataFrame:
    """``search`` in all tiles, for what is at least as good as in the anchor's own."""
    near = search(trees, asked, k, reach, at_home=True).where(F.col("rank") == k).select("query", "score").toPandas()
    enough = asked["query"].map(near.set_index("query")["score"]) * 100
    return search(trees, asked.assign(low=np.fmax(asked["low"], enough)), k, reach)


def mine(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
         positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    inner product. For each of them, the ``negatives`` best rows of other labels follow whose score is between
    ``least`` and ``most`` percent of the positive's. Ties go to the smaller key. An anchor
    without positives, and a positive without such negatives, have no rows.

    Rows with a null key, label or vector, or with a null or non-finite component, take no part,
    and of rows with the same key only one does. Vectors are compared with those of the same length.
    Other columns are ignored. Every task holds a block of anchors; more anchors take more passes.
    """
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = vectors.withColumn("_anchor", is_anchor).select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"),
                                                          F.col(vector).cast("array<double>").alias("vector"), F.coalesce("_anchor", F.lit(False)).alias("anchor"), F.col(label).isNull().alias("unlabelled"))
    rows = rows.where(F.col("id").isNotNull() & ~F.col("unlabelled") & F.col("vector").isNotNull() & finite & (F.size("vector") > 0))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*").checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    total, reach = rows.agg(F.count("*"), F.max(norm)).first()
    spark, nothing = rows.sparkSession, "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    if not total:
        return spark.createDataFrame([], nothing)
    reach = reach or 1.0
    placed = with_tile(rows, reach, total).checkpoint()

    def grow(tile: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree(tile["id"].to_numpy(), tile["label"].to_numpy(), np.stack(tile["vector"]), reach)
        return pd.DataFrame({"tile": tile["tile"].iloc[:1], "size": tile["size"].iloc[:1], "tree": [pickle.dumps(tree)]})

    trees = placed.groupBy("tile").applyInPandas(grow, "tile long, size int, tree binary").checkpoint()
    anchors = placed.where("anchor").select(F.col("id").alias("anchor"), "label", "vector", "tile", "size")
    blocks, results = -(-anchors.count() // BLOCK), []
    for block in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("anchor"), F.lit(blocks)) == block).toPandas()
        asked = asked.assign(query=np.arange(len(asked)), same=True, low=-np.inf, high=np.inf)
        near = best(trees, asked, positives, reach).toPandas()
        asked = near.rename(columns={"id": "positive", "score": "positive_score"}).drop(columns="rank").merge(asked, on="query")
        asked = asked.assign(query=np.arange(len(asked)), same=False, low=least * asked["positive_score"], high=most * asked["positive_score"])
        asked = asked[asked["low"] <= asked["high"]]
        if len(asked):
            pairs = spark.createDataFrame(asked[["query", "anchor", "positive", "positive_score"]])
            results.append(best(trees, asked, negatives, reach).join(pairs, "query").select(
                F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], nothing)
