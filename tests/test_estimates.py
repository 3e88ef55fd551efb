"""Jobs without one exact answer: sketches within their bounds, forecasts, recommendations."""

import datetime as dt

from studgrid import runs
from studgrid.plans import baskets, report
from tests.compare import duck
from tests.conftest import data_dir


def test_distinct_part_sketches_within_five_percent(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    exact = dict(con.execute("SELECT color_id, count(DISTINCT part_num) FROM inventory_parts GROUP BY 1").fetchall())
    got = {r.color_id: r.approx_parts for r in runs.approx_distinct_parts_by_color(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    exact2 = {
        (a, b): n
        for a, b, n in con.execute(
            "SELECT p.part_cat_id, ip.color_id, count(DISTINCT ip.part_num) FROM inventory_parts ip "
            "JOIN parts p ON p.part_num = ip.part_num JOIN part_categories k ON k.id = p.part_cat_id "
            "JOIN colors c ON c.id = ip.color_id GROUP BY 1, 2"
        ).fetchall()
    }
    got2 = {(r.category_id, r.color_id): r.approx_part_count for r in runs.approx_category_color_report(spark, base).collect()}
    assert got2.keys() == exact2.keys()
    assert all(abs(got2[k] - v) <= 0.05 * v for k, v in exact2.items())


def test_forecast_follows_a_linear_history(spark):
    start = dt.datetime(2026, 1, 1, 10)
    # Made-up runs: one report rising by 5 a day, one flat report.
    rows = [(i + 1, "Rising", start + dt.timedelta(days=i), 100 + 5 * i) for i in range(10)]
    rows += [(20 + i, "flat ", start + dt.timedelta(days=2 * i), 7) for i in range(4)]
    log = spark.createDataFrame(rows, report.LOG_SCHEMA)
    got = {r.report_key: r for r in report.report_value_forecast(log).collect()}
    rising = got["rising"]
    assert rising.n_runs == 10 and rising.last_value == 145
    assert abs(rising.forecast_value - 150) < 1e-6
    assert rising.next_run_date == start + dt.timedelta(days=10)
    assert abs(got["flat"].forecast_value - 7) < 1e-9


def test_recommendations_follow_co_occurrence(spark):
    # Made-up baskets: a and b always appear together, c appears alone.
    rows = [(i, p, 0, 1, False, None) for i in range(1, 21) for p in ("a", "b")]
    rows += [(21, "a", 0, 1, False, None), (22, "c", 0, 1, False, None)]
    lines = spark.createDataFrame(rows, "inventory_id long, part_num string, color_id long, quantity int, is_spare boolean, img_url string")
    parts = spark.createDataFrame([("a",), ("b",), ("c",)], "part_num string")
    recs = baskets.part_recommendations(lines, parts, k=3).collect()
    by_inv = {}
    for r in recs:
        by_inv.setdefault(r.inventory_id, []).append(r)
    assert [r.part_num for r in by_inv[21]] == ["b"]
    assert 0 < by_inv[21][0].score <= 1
    assert all(r.part_num not in ("a", "b") for i in range(1, 21) for r in by_inv.get(i, []))
    assert 22 not in by_inv


def test_baskets_of_the_same_frequent_parts_are_compared_as_one(spark):
    # Made-up baskets: 300 in three contents of frequent parts, each with a rare part of its own.
    contents = [("a", "b", "c"), ("a", "b"), ("b", "d")]
    rows = [(i, p) for i in range(300) for p in (*contents[i % 3], f"rare{i}")]
    lines = spark.createDataFrame(rows + rows[:50], "inventory_id long, part_num string")
    held, support = baskets._common_contents(lines, 50)
    assert support == 50 and {tuple(r.held): r.n for r in baskets._different(held).collect()} == {c: 100 for c in contents}
    pairs = {(r.part_a, r.part_b): r.support for r in baskets.frequent_part_pairs(lines, 50).collect()}
    assert pairs == {("a", "b"): 200, ("a", "c"): 100, ("b", "c"): 100, ("b", "d"): 100}
    found = baskets.part_recommendations(lines, spark.createDataFrame([(p,) for p in "abcd"], "part_num string"), 2, 50).collect()
    best = {0: [("d", 1 / 3)], 1: [("c", 1 / 2), ("d", 1 / 3)], 2: [("a", 2 / 3), ("c", 1 / 3)]}
    assert {(r.inventory_id, r.rank): (r.part_num, r.score) for r in found} == {
        (i, rank): rule for i in range(300) for rank, rule in enumerate(best[i % 3], 1)}
