"""Hard negatives and clusters against plain loops, on small vectors made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from studgrid.llm.centroids import Bisectors, cluster_vectors
from studgrid.llm.hard_negatives import exact_scores, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, tile string, parts string, anchor string, cluster string"


def frame(spark, rows):
    """Vectors with columns whose names clash with those that operators use."""
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA)


def vectors(n, size=6, seed=1):
    rng = random.Random(seed)
    return [(i, [rng.gauss(i % 3 * 0.3, 0.3) for _ in range(size)], i % 4) for i in range(n)]


ODD = [
    (900, None, 1), (901, [0.5, None, 0.5, 0.5, 0.5, 0.5], 1), (902, [math.nan] * 6, 1), (903, [math.inf] + [0.1] * 5, 2),
    (904, [0.1] * 6, None), (None, [0.1] * 6, 1), (905, [], 1), (906, [1e30] * 6, 1), (907, [0.0] * 6, 2), (908, [0.0] * 6, 3),
]


@pytest.mark.parametrize("size, top", [(1, 3), (8, 200), (13, 40_000), (64, 2**24 - 1)])
def test_looked_up_scores_are_inner_products(size, top):
    rng = np.random.default_rng(size)
    anchors, rows = rng.integers(-top, top + 1, (5, size)), rng.integers(-top, top + 1, (150, size))
    assert (exact_scores(anchors, rows) == rows @ anchors.T).all()


def plain_hard_negatives(rows, every):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and abs(x) < 1e4 for x in v):
            parts = np.array([math.floor(256 * x) for x in v] + [0] * (6 - len(v)))
            usable.setdefault(i, (label, parts))
    out = set()
    for a, (label, own) in usable.items():
        if a % every:
            continue
        scored = sorted((-int(own @ v), i, other) for i, (other, v) in usable.items())
        for p, i, _ in [r for r in scored if r[2] == label and r[1] != a][:5]:
            hard = [r for r in scored if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p]
            out |= {(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard[:10], 1)}
    return out


def test_hard_negatives_match_plain_loops(spark, monkeypatch):
    monkeypatch.setattr("studgrid.llm.hard_negatives.ROWS", 40)
    monkeypatch.setattr("studgrid.llm.hard_negatives.ANCHORS", 7)
    copies = [(500 + i, [0.4] * 6, i % 2) for i in range(40)]
    rows = vectors(150) + copies + ODD
    found = hard_negatives(frame(spark, rows + rows[:9]), F.col("vec_id") % 10 == 0).collect()
    expected = plain_hard_negatives(rows, 10)
    assert len(found) == len(expected) > 500
    assert {tuple(r) for r in found} == expected


def test_bisectors_find_the_nearest_and_prefer_the_smaller_number():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-4, 5, (9, 3))
    centroids[7] = centroids[2]
    points = rng.integers(-6, 7, (2000, 3))
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    planes = Bisectors(centroids)
    assert (planes.nearest(points) == distances.argmin(1)).all()
    assert (planes.distances(points, planes.nearest(points)) == distances.min(1)).all()


def test_clusters_match_plain_loops(spark):
    rows = vectors(200) + ODD
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == 6 and all(x is not None and abs(x) < 1e4 for x in v)]
    first = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in first[:5]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(4):
        numbers = [near(v)[1] for _, v in kept]
        for n in range(5):
            own = [v for (_, v), m in zip(kept, numbers) if m == n]
            if own:
                centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    inertia = [0] * 5
    for _, v in kept:
        inertia[near(v)[1]] += near(v)[0]
    expected = {(i, near(v)[1], near(v)[0], inertia[near(v)[1]], sum(inertia),
                 hashlib.sha256(",".join(map(str, centroids[near(v)[1]])).encode()).hexdigest()) for i, v in kept}
    found = cluster_vectors(frame(spark, rows), k=5, rounds=4, size=6).collect()
    assert len(found) == len(kept) and {tuple(r) for r in found} == expected


def test_repeated_rows_and_few_keys(spark):
    row = (1, [0.5] * 6, 1)
    found = cluster_vectors(frame(spark, [row, row, (2, [0.1] * 6, 1)]), k=5, size=6).collect()
    assert sorted((r.vec_id, r.distance) for r in found) == [(1, 0), (1, 0), (2, 0)]
    assert len({r.cluster for r in found}) == 2


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert cluster_vectors(empty, size=6).count() == 0
    assert cluster_vectors(frame(spark, [(1, None, 1)]), size=6).count() == 0
