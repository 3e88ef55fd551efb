"""Generic operators against brute force: numbering, ranking, order statistics, sampling."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from studgrid import runs
from studgrid.operators.numbering import number_rows
from tests.conftest import data_dir


def test_numbering_is_dense_and_ordered_for_any_partitioning(spark):
    rows = [(f"p{random.Random(i).randint(0, 50):03d}", c) for i in range(400) for c in (None, i % 7)]
    df = spark.createDataFrame(rows, "k string, c long")
    want = sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    for n in (1, 3, 16):
        got = number_rows(df.repartition(5), [F.col("k"), F.col("c").asc_nulls_first()], num_partitions=n).collect()
        got = sorted(got, key=lambda r: r.id)
        assert [r.id for r in got] == list(range(1, len(rows) + 1))
        assert [(r.k, r.c) for r in got] == want


def test_sample_is_reproducible_and_within_bounds(spark):
    base = data_dir("sf0.01")
    a = runs.sampled_inventory_lines(spark, base, 0.05, 11)
    b = runs.sampled_inventory_lines(spark, base, 0.05, 11)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    lines = spark.read.parquet(base + "/inventory_parts.parquet")
    assert a.exceptAll(lines).count() == 0
    n_by_color = Counter(r.color_id for r in lines.select("color_id").collect())
    k_by_color = Counter(r.color_id for r in a.select("color_id").collect())
    f = 0.05
    for c, n in n_by_color.items():
        assert abs(k_by_color[c] - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    other = runs.sampled_inventory_lines(spark, base, 0.05, 12)
    assert sorted(map(repr, other.collect())) != sorted(map(repr, a.collect()))


def test_similar_pairs_match_brute_force_on_near_copies(spark):
    from studgrid.plans.baskets import similar_inventory_pairs

    rnd = random.Random(9)
    sets = {}
    for inv in range(60):
        base = rnd.sample(range(40), rnd.randint(5, 25))
        sets[inv] = set(base)
        if inv % 3 == 0:
            copy = set(base)
            if rnd.random() < 0.5 and len(copy) > 1:
                copy.discard(next(iter(copy)))
            if rnd.random() < 0.5:
                copy.add(100 + inv)
            sets[1000 + inv] = copy
    rows = [(i, f"p{x}", x % 3, 1, False, None) for i, s in sets.items() for x in s]
    rows += rows[:10]  # repeated lines do not change contents
    df = spark.createDataFrame(rows, "inventory_id long, part_num string, color_id long, quantity int, is_spare boolean, img_url string")
    got = {(r.inventory_a, r.inventory_b): r.jaccard for r in similar_inventory_pairs(df).collect()}
    want = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            inter = len(sets[a] & sets[b])
            jac = inter / len(sets[a] | sets[b])
            if jac >= 0.9:
                want[(a, b)] = jac
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)
