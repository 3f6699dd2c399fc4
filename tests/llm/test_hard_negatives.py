import numpy as np
import pytest
from pyspark.sql import functions as F

from tickermood.llm import hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>, query string, score double"


def by_full_comparison(rows):
    usable = {i: (i, label, np.array(v)) for i, label, v, *_ in rows if None not in (i, label, v) and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor, label, v in usable.values():
        if anchor % 5 == 0:
            scores = sorted((-int(v @ w), i, other) for i, other, w in usable.values() if len(w) == len(v) and i != anchor)
            for p, positive, _ in [s for s in scores if s[2] == label][:5]:
                fit = [s for s in scores if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
                found |= {(anchor, positive, rank, i, float(-p), float(-n)) for rank, (n, i, _) in enumerate(fit, 1)}
    return found


def made_up_vectors():
    pick = np.random.default_rng(3)
    centres = pick.integers(-90, 90, (12, 8))
    rows = [(i, "abc"[pick.integers(3)], (centres[pick.integers(12)] + pick.integers(-20, 20, 8)).astype(float).tolist(), "q", 0.5) for i in range(700)]
    rows += [(i, "abc"[i % 3], [50.0] * 8, "q", None) for i in range(700, 900)]  # copies: ties everywhere
    rows += [(i, "ab"[i % 2], [float(i % 7), 9.0], None, None) for i in range(900, 950)]  # another length
    return rows + [(1000, None, [1.0] * 8, "", 0.0), (1005, "a", None, "", 0.0), (1010, "a", [None] * 8, "", 0.0), (1015, "a", [float("nan")] * 8, "", 0.0),
                   (1020, "a", [], "", 0.0), (None, "a", [1.0] * 8, "", 0.0), (1025, "a", [0.0] * 8, "", 0.0), (1025, "a", [0.0] * 8, "", 0.0)]


@pytest.mark.parametrize("tile, block", [(60, 50), (4096, 16_384)])
def test_equal_to_full_comparison(spark, monkeypatch, tile, block):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_up_vectors()
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == by_full_comparison(rows)


def test_nodes_cover_what_lies_below():
    vectors = np.random.default_rng(1).normal(size=(2000, 4))
    reach = np.linalg.norm(vectors, axis=1).max()
    tree, units = hard_negatives.CoverTree(np.arange(2000), np.zeros(2000), vectors, reach), hard_negatives.augmented(vectors, reach)

    def below(node):
        centre, radius, own, children = tree.nodes[node]
        points = np.concatenate([own, *map(below, children)]).astype(int)
        assert hard_negatives.angles(units[points], centre).max() <= radius + hard_negatives.SLACK
        assert all(tree.nodes[c][1] <= radius / 2 + hard_negatives.SLACK for c in children)
        return points

    assert sorted(below(0)) == list(range(2000))
    assert len(tree.nodes) > 20


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
