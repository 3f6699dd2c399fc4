"""Near-duplicate vectors found through the reference points they are nearest to.

A few hundred of the vectors serve as pivots, and every vector is described by its
nearest ones. Two vectors with a high cosine share most of them, so each pair of
pivots has an inverted list of the vectors near both: vectors on one list share at
least two pivots, and only they are compared, exactly. The number of pivots grows
with the square root of the table, which keeps the lists short. Links join vectors
into groups, and a second comparison inside each group counts every link there,
those of vectors that shared too few pivots included.

Equal vectors are one point with a count. A list or group longer than a tile is
compared in tiles, each a small matrix product, and a tile returns link counts and
roots, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.components import components

TILE = 512
FEWEST_PIVOTS, MOST_PIVOTS = 64, 4096


def pivot_count(vectors: int) -> int:
    return min(max(FEWEST_PIVOTS, 2 * math.isqrt(vectors)), MOST_PIVOTS)


def unit(rows) -> np.ndarray:
    """Rows scaled to length one, in double precision and without overflow."""
    matrix = np.array(list(rows), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def describe(points: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """Add ``pivots``, the numbers of each vector's nearest reference points in order."""
    nearest = min(nearest, len(pivots))

    @F.pandas_udf("array<int>")
    def permutation(vectors: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(vectors), TILE):
            near = unit(vectors.iloc[start : start + TILE]) @ pivots.T
            top = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
            found += list(np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1).astype(np.int32))
        return pd.Series(found, dtype=object)

    return points.withColumn("pivots", permutation("vector"))


def inverted_lists(described: DataFrame, nearest: int, pivots: int) -> DataFrame:
    """One row per vector and pair of its pivots; ``list`` numbers the pair."""
    shared = F.array_sort("pivots")
    pairs = [F.element_at(shared, i + 1).cast("long") * pivots + F.element_at(shared, j + 1)
             for i, j in combinations(range(min(nearest, pivots)), 2)]
    return described.withColumn("list", F.explode(F.array(*pairs)))


def deal_to_tiles(listed: DataFrame) -> DataFrame:
    """Cut lists of more than a tile's rows into segments, and send each vector to
    the tiles that pair its own segment with every segment of its list."""
    long = listed.groupBy("list").count().where(F.col("count") > TILE)
    long = long.select("list", F.ceil(F.col("count") / TILE).cast("int").alias("segments"))
    listed = listed.join(long, "list", "left").withColumn("segments", F.coalesce("segments", F.lit(1)))
    listed = listed.withColumn("segment", F.pmod(F.xxhash64("point"), "segments").cast("int"))
    other = F.transform(F.sequence(F.lit(0), F.col("segments") - 1), lambda s: F.struct(
        F.least("segment", s).alias("low"), F.greatest("segment", s).alias("high")))
    return listed.withColumn("tile", F.explode(other)).select(
        "list", "tile.low", "tile.high", "segment", "point", "copies", "vector")


def linked_within(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Link counts and local roots of the points in whole tiles."""
    tile = rows.groupby(["list", "low", "high"], sort=False).ngroup().to_numpy()
    matrix, segment = unit(rows["vector"]), rows["segment"].to_numpy()
    a, b = np.nonzero(np.triu((matrix @ matrix.T >= threshold) & (tile[:, None] == tile), 1))
    across = (rows["low"] != rows["high"]).to_numpy()
    keep = (segment[a] != segment[b]) == across[a]
    a, b = a[keep], b[keep]
    copies, point, n = rows["copies"].to_numpy(), rows["point"].to_numpy(), len(rows)
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    root, before = point.copy(), None
    while len(a) and not np.array_equal(root, before):
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    return pd.DataFrame({"point": point, "links": links.astype(np.int64), "root": root})[links > 0]


def compare_lists(listed: DataFrame, threshold: float) -> DataFrame:
    """``(point, links, root)`` for the points with links within a tile of their
    list: how many, and a point that they lead to."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = np.flatnonzero((rows[["list", "low", "high"]] != rows[["list", "low", "high"]].shift()).any(axis=1))
            done = 0
            while done < starts[-1]:  # whole tiles, up to TILE rows or one tile at a time
                i = np.searchsorted(starts, done + TILE, "right") - 1
                end = starts[i] if starts[i] > done else starts[i + 1]
                yield linked_within(rows.iloc[done:end], threshold)
                done = end
            rest = rows.iloc[done:]
        if rest is not None and len(rest):
            yield linked_within(rest, threshold)

    tiles = deal_to_tiles(listed).repartition("list", "low", "high").sortWithinPartitions("list", "low", "high")
    return tiles.mapInPandas(compare, "point long, links long, root long")


def linked(points: DataFrame, threshold: float, nearest: int) -> DataFrame:
    """``(vector, links, component)`` for different vectors of one length."""
    wanted = pivot_count(points.count())
    sample = points.orderBy(F.xxhash64("point"), "point").limit(wanted).select("vector").collect()
    if len(sample) > 1:
        pivots = unit(r["vector"] for r in sample)
        described = describe(points, pivots, nearest).checkpoint()
        found = compare_lists(inverted_lists(described, nearest, len(pivots)), threshold)
        groups = components(found.select(F.col("point").alias("a"), F.col("root").alias("b")))
        grouped = groups.union(groups.select("component", "component").distinct()).toDF("point", "list")
        links = compare_lists(points.join(grouped, "point"), threshold).groupBy("point").agg(F.sum("links").alias("links"))
        points = points.join(links, "point", "left").join(groups, F.col("point") == F.col("node"), "left")
    else:
        points = points.withColumns({"links": F.lit(0).cast("long"), "component": F.lit(None).cast("long")})
    return points.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                         F.coalesce("component", "point").alias("component"))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95, nearest: int = 6) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors are linked when their cosine, in double precision, is ``threshold`` or
    more. ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest key reachable by links, and ``kept`` marks the row that bears it.
    Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing, and vectors only with others of their length. Other columns of
    ``vectors`` are ignored.
    """
    rows = vectors.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"))
    finite = F.forall("_vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    usable = rows.where(finite & F.exists("_vector", lambda x: x != 0))
    points = usable.groupBy(F.col("_vector").alias("vector")).agg(F.min("_key").alias("point"), F.count("*").alias("copies")).checkpoint()
    lengths = [r["length"] for r in points.select(F.size("vector").alias("length")).distinct().collect()]
    points = reduce(DataFrame.union, [linked(points.where(F.size("vector") == n), threshold, nearest) for n in lengths] or [linked(points, threshold, nearest)])
    out = rows.join(points, F.col("_vector") == F.col("vector"), "left")
    component = F.coalesce("component", "_key")
    return out.select(F.col("_key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("_key") == component, F.lit(False)).alias("kept"))
