"""Part lists, coverage and the usage fact on small catalogs made up for these tests, and their laws on the shipped tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from studgrid import runs
from studgrid.model import SPECS
from studgrid.plans.pieces import buildable_sets, set_bill_of_materials
from studgrid.plans.publishing import publish_named_tables
from studgrid.plans.schedule import report_schedule_gaps
from studgrid.sources.named import publish
from tests.conftest import data_dir


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SPECS[table].schema())


def made_up_catalog(seed):
    """Sets 0-19 with nestings that only go upward, but for one loop, figures, old versions and unknown names."""
    rng = random.Random(seed)
    sets = [f"s{i}" for i in range(20)]
    inventories = [(i, 2, name) for i, name in enumerate([*sets, "fig-1", "fig-2"]) if i != 19] + [(50, None, "s0"), (51, 1, "s1"), (52, 9, "ghost")]
    nested = [(a, f"s{b}", rng.choice([1, 2, 3, None])) for a in range(17) for b in rng.sample(range(a + 1, 20), 2)]
    nested += [(17, "s18", 1), (18, "s17", 1), (3, "ghost", 5), (50, "s2", 7)]
    figures = [(rng.randrange(19), rng.choice(["fig-1", "fig-2", "fig-9"]), rng.choice([1, 4, None])) for _ in range(15)]
    lines = [(i, f"p{rng.randrange(4)}", rng.randrange(3), rng.choice([0, 1, 5, None]), rng.choice([True, False, False, None]), None)
             for i in [*range(22), 50, 51, 52] for _ in range(4)]
    return sets, inventories, nested, figures + figures[:2], lines + lines[:5]


def plain_part_list(name, catalog, above=()):
    """The list of one set by plain recursion; None if it reaches a loop."""
    sets, inventories, nested, figures, lines = catalog
    newest = lambda n: max(((v is not None, v or 0, i) for i, v, s in inventories if s == n), default=(0, 0, None))[2]
    if name in above:
        return None
    own, total = newest(name), Counter()
    counting = lambda i: [(p, c, q) for inv, p, c, q, spare, _ in lines if inv == i and spare is False and q is not None]
    add = lambda rows, times: [total.update({(p, c): q * times}) for p, c, q in rows]
    if own is None:
        return total
    add(counting(own), 1)
    for inv, figure, times in figures:
        if inv == own and times is not None and newest(figure) is not None:
            add(counting(newest(figure)), times)
    for inv, child, times in nested:
        if inv == own and child in sets and times is not None:
            below = plain_part_list(child, catalog, (*above, name))
            if below is None:
                return None
            add([(p, c, q) for (p, c), q in below.items()], times)
    return total


@pytest.mark.parametrize("seed", [1, 2])
def test_part_lists_match_plain_recursion(spark, seed):
    catalog = made_up_catalog(seed)
    sets, inventories, nested, figures, lines = catalog
    found = set_bill_of_materials(
        frame(spark, "set_catalog", [(s, s, 2020, 1, 1, None) for s in sets]), frame(spark, "inventories", inventories),
        frame(spark, "inventory_sets", nested), frame(spark, "inventory_minifigs", figures), frame(spark, "inventory_parts", lines))
    expected = {(s, p, c): q for s in sets for (p, c), q in (plain_part_list(s, catalog) or {}).items()}
    assert plain_part_list("s17", catalog) is None
    assert {(r.set_num, r.part_num, r.color_id): r.quantity for r in found.collect()} == expected


def test_owned_sets_can_be_built_and_owning_more_never_covers_less(spark):
    base, names = data_dir("sf0.001"), None
    coverage = {}
    for n in (0, 3, 40):
        names = [r.set_num for r in spark.read.parquet(f"{base}/set_catalog.parquet").orderBy("set_num").limit(n).collect()]
        rows = {r.set_num: r for r in runs.buildable_sets(spark, base, names + names[:1]).collect()}
        assert all(rows[s].buildable and rows[s].coverage == 1 for s in names if s in rows)
        assert all(r.coverage >= coverage.get(s, 0) for s, r in rows.items())
        coverage = {s: r.coverage for s, r in rows.items()}
    assert max(coverage.values()) == 1


def test_a_set_owned_twice_counts_twice(spark):
    sets = frame(spark, "set_catalog", [(s, s, 2020, 1, 1, None) for s in ("a", "b")])
    inventories = frame(spark, "inventories", [(1, 1, "a"), (2, 1, "b")])
    lines = frame(spark, "inventory_parts", [(1, "p", 0, 2, False, None), (2, "p", 0, 5, False, None)])
    owned = spark.createDataFrame([("a",), ("a",)], "set_num string")
    assert {(r.set_num, r.available_pieces, r.buildable) for r in buildable_sets(sets, inventories, lines, owned).collect()} == {
        ("a", 2, True), ("b", 4, False)}


def test_usage_fact_counts_every_line_and_answers_the_report(spark):
    base = data_dir("sf0.01")
    fact = runs.fact_part_usage(spark, base, "usage_laws")
    assert fact.agg(F.sum("n_lines")).first()[0] == spark.read.parquet(f"{base}/inventory_parts.parquet").count()
    names = {t: {r.name: r.id for r in spark.read.parquet(f"{base}/{t}.parquet").collect()} for t in ("part_categories", "colors")}
    asked = fact.where((F.col("category_id") == names["part_categories"][runs.DEFAULT_CATEGORY])
                       & (F.col("color_id") == names["colors"][runs.DEFAULT_COLOR]))
    assert asked.select("part_num").distinct().count() == runs.category_color_report(spark, base).first().part_count > 0


def test_a_failed_rebuild_keeps_the_earlier_rows(spark):
    publish({"a": spark.range(3), "b": spark.range(4)}, "kept_rows")
    broken = spark.range(5).select(F.raise_error(F.lit("made up to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up to fail"):
        publish({"a": spark.range(9), "b": broken}, "kept_rows")
    assert (spark.table("kept_rows.a").count(), spark.table("kept_rows.b").count()) == (3, 4)
    publish({"a": spark.table("kept_rows.a").where("id > 0")}, "kept_rows")
    assert spark.table("kept_rows.a").count() == 2


def test_names_of_both_databases_join(spark):
    tables = {name: frame(spark, name, []) for name in SPECS if name != "report_log"}
    tables["colors"] = frame(spark, "colors", [(1, "Red", "FF0000", False, 1, 1, None, None)] * 2)
    for _ in range(2):
        rows = publish_named_tables(spark, tables, "joined_source", "joined_mart").collect()
        assert len(rows) == 15 and sum(r.n_rows for r in rows) == 4
    assert spark.sql("SELECT * FROM joined_source.colors s JOIN joined_mart.dim_color d ON d.id = s.id").count() == 4


def test_gaps_across_months(spark):
    days = ["2024-01-30 10:00", "2024-01-31 09:00", "2024-02-01 00:00", "2024-02-01 23:59", "2024-02-04 10:00", "2024-05-02 10:00", None]
    log = spark.createDataFrame([(n, d) for n, d in zip(["A", "a ", "A", "a", "A", "A", "A"], days)] + [(None, "2024-03-01 10:00")],
                                "report_name string, report_date string").withColumn("report_date", F.col("report_date").cast("timestamp_ntz"))
    assert {tuple(map(str, r)) for r in report_schedule_gaps(log).collect()} == {
        ("a", "2024-02-02", "2024-02-03", "2"), ("a", "2024-02-05", "2024-05-01", "87")}
