import math
from collections import defaultdict

import numpy as np
import pytest

from tidelake.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string, score int"


def expected_negatives(rows, every=100):
    """Every score of every anchor, from rows (vec_id, label, embedding)."""
    usable = [(i, label, np.floor(256 * np.array(v, dtype=float))) for i, label, v in rows
              if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, x in usable:
        if anchor % every:
            continue
        scored = sorted((-int(x @ y), i, other) for i, other, y in usable if len(y) == len(x))
        for score, positive in [(-s, i) for s, i, other in scored if other == label and i != anchor][:5]:
            within = [(-s, i) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score][:5]
            found += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(within, 1)]
    return sorted(found)


def vectors():
    """Made-up vectors around a few directions, with ties, a large group of copies and odd rows."""
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(6, 8))
    rows = [(i, int(pick.integers(4)), (centres[i % 6] + 0.3 * pick.normal(size=8)).astype("float32").tolist()) for i in range(900)]
    rows += [(1000 + i, i % 4, centres[0].astype("float32").tolist()) for i in range(400)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows += [(2000 + 100 * i, 1, v) for i, v in enumerate(odd)] + [(3000, None, rows[0][2]), (3001, 2, [1.5, 2.0]), (3002, 1, [1.0, 3.0])]
    return [*rows, rows[7], rows[1299]]


@pytest.mark.parametrize("group, block", [(1 << 14, 1 << 14), (5, 64)])
def test_negatives_match_brute_force(spark, monkeypatch, group, block):
    monkeypatch.setattr(H, "GROUP", group)
    monkeypatch.setattr(H, "BLOCK", block)
    rows = vectors()
    got = H.hard_negatives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == expected_negatives(rows)


def test_bounds_spare_most_rows_of_tight_groups():
    pick = np.random.default_rng(6)
    centres = np.eye(16)
    rows = [(i, i % 3, centres[i % 16] + 0.01 * pick.normal(size=16)) for i in range(3200)]
    anchors = [{"vec_id": i, "label": label, "embedding": v.tolist(), "windows": [{"low": 50_000, "high": 70_000}]} for i, label, v in rows[:256]]
    scored = defaultdict(int)

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored["pairs"] += self.shape[0] * other.shape[-1]
            return np.asarray(self) @ np.asarray(other)

    tree = H.AnchorTree(anchors)
    tree.vectors = tree.vectors.view(Counted)
    ids, labels, own = (np.array([r[k] for r in rows]) for k in range(3))
    H.Best(tree, 5).offer(ids, labels, np.floor(256 * own), same_label=False)
    assert 0 < scored["pairs"] < 256 * 3200 / 5


def test_no_vectors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
