"""The mart: publication rules, numbering, measure checks; log compaction; line quarantine."""

import pytest
from pyspark.sql import functions as F

from studgrid.operators import dedup
from studgrid.plans import mart, orphan_jobs
from studgrid.session import new_run_dir
from studgrid.sources.store import TableStore
from tests.conftest import data_dir

NAMES = ("colors", "part_categories", "parts", "elements", "inventory_parts", "part_relationships")


def _tables(spark):
    return {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in NAMES}


def _clean(t):
    """Tables without unknown colors or categories, so the fact's links hold."""
    out = dict(t)
    out["elements"] = t["elements"].join(t["colors"].select(F.col("id").alias("color_id")), "color_id", "left_semi")
    out["parts"] = t["parts"].join(t["part_categories"].select(F.col("id").alias("part_cat_id")), "part_cat_id", "left_semi")
    return out


def _build(store, t, mode):
    return {r.table_name: r for r in mart.build_mart(
        store, t["colors"], t["part_categories"], t["parts"], t["elements"], t["inventory_parts"], t["part_relationships"], mode
    ).collect()}


def test_fail_mode_keeps_the_earlier_mart(spark):
    store = TableStore(spark, new_run_dir(spark, "mart"))
    good = _build(store, _clean(_tables(spark)), "fail")
    assert all(r.published and r.n_violations == 0 for r in good.values())
    n_before = store.read("fact_parts").count()
    bad = _build(store, _tables(spark), "fail")
    assert bad["fact_parts"].n_violations > 0 and not any(r.published for r in bad.values())
    assert store.read("fact_parts").count() == n_before
    rep = _build(store, _tables(spark), "report")
    assert all(r.published for r in rep.values())
    assert store.read("fact_parts").count() == rep["fact_parts"].n_rows


def test_fact_ids_are_one_to_n(spark):
    t = _tables(spark)
    fact = mart.fact_parts(t["parts"], t["elements"], t["inventory_parts"], t["part_relationships"])
    ids = sorted(r.id for r in fact.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    first = fact.orderBy("id").first()
    assert first.part_num == t["parts"].agg(F.min("part_num")).first()[0]


def test_fact_measure_beyond_32_bits_fails(spark):
    parts = spark.createDataFrame([("p", "n", 1)], "part_num string, name string, part_cat_id long")
    elements = spark.createDataFrame([], "element_id string, part_num string, color_id long, design_id long")
    lines = spark.createDataFrame([(1, "p", 0, 2_000_000_000), (2, "p", 0, 2_000_000_000)], "inventory_id long, part_num string, color_id long, quantity int")
    rels = spark.createDataFrame([], "rel_type string, child_part_num string, parent_part_num string")
    with pytest.raises(Exception, match="32 bits"):
        mart.fact_parts(parts, elements, lines, rels).collect()


def test_compaction_refuses_conflicting_copies(spark):
    log = spark.createDataFrame([(1, "a", None, 1), (1, "a", None, 1), (2, "b", None, 2)], "log_id long, report_name string, report_date timestamp_ntz, result_value int")
    assert dedup.compact(log, "log_id").count() == 2
    bad = log.unionByName(spark.createDataFrame([(2, "b", None, 3)], log.schema))
    with pytest.raises(dedup.ConflictingCopiesError):
        dedup.compact(bad, "log_id")


def test_quarantine_reasons_in_order(spark):
    lines = spark.createDataFrame(
        [(1, "p", 0, 1), (9, "zz", 7, 1), (None, "p", None, 1), (1, "P", 0, 1), (1, "p", 0, 1)],
        "inventory_id long, part_num string, color_id long, quantity int",
    )
    parents = {
        "inventories": spark.createDataFrame([(1,)], "id long"),
        "parts": spark.createDataFrame([("p",)], "part_num string"),
        "colors": spark.createDataFrame([(0,)], "id long"),
    }
    store = TableStore(spark, new_run_dir(spark, "quarantine"))
    out = orphan_jobs.inventory_parts_quarantine(store, lines, parents).collect()
    got = sorted((r.inventory_id or 0, r.part_num, tuple(r.reasons), r.valid) for r in out)
    assert got == sorted([
        (1, "p", (), True), (1, "p", (), True),
        (9, "zz", ("unknown_inventory", "unknown_part", "unknown_color"), False),
        (0, "p", ("unknown_inventory", "unknown_color"), False),
        (1, "P", ("unknown_part",), False),
    ])
    assert store.read("inventory_parts_clean").count() == 2
    assert store.read("inventory_parts_quarantine").count() == 3
