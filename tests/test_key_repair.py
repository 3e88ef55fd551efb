"""Repairing keys on small tables made up for this test."""

from pyspark.sql import functions as F

from studgrid.model import CATALOG_TABLES, SPECS
from studgrid.plans.key_repair import repair_near_miss_keys
from studgrid.session import new_run_dir


def test_keys_are_repaired_once_and_all_else_stays(spark):
    tables = {t: spark.createDataFrame([], SPECS[t].schema()) for t in CATALOG_TABLES}
    part = lambda k: (k, "x", 1, "Plastic")
    tables["parts"] = spark.createDataFrame([part(k) for k in ("a1", "Dup", "dup", "b2 ", "b2 ")], SPECS["parts"].schema())
    keys = ["a1", " A1\t", "A1", "DUP", "dup", "b2", "zz", None, "A1"]
    tables["elements"] = spark.createDataFrame(
        [(str(i), k, 1, None) for i, k in enumerate(keys)], SPECS["elements"].schema())
    tables["set_catalog"] = spark.createDataFrame([("S-1", "s", 2000, 1, 5, None)], SPECS["set_catalog"].schema())
    tables["minifigs"] = spark.createDataFrame([("fig-1", "f", 3, None), ("s-1", "g", 3, None)], SPECS["minifigs"].schema())
    tables["inventories"] = spark.createDataFrame(
        [(1, 1, "FIG-1"), (2, 1, "S-1 "), (3, 1, "s-1")], SPECS["inventories"].schema())
    folder = new_run_dir(spark, "repair")
    report = {r.child_column: tuple(r)[1:] for r in repair_near_miss_keys(tables, folder).collect()}
    assert len(report) == 7
    assert report["elements.part_num"] == (2, 4, 1, 1)
    assert report["inventories.set_num"] == (1, 1, 1, 0)
    assert report["inventory_parts.part_num"] == (0, 0, 0, 0)
    written = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("elements", "inventories")}
    assert [r.part_num for r in written["elements"].orderBy(F.col("element_id").cast("int")).collect()] == [
        "a1", "a1", "a1", "DUP", "dup", "b2 ", "zz", None, "a1"]
    again = repair_near_miss_keys(tables | written, new_run_dir(spark, "repair")).agg(F.sum("n_repaired")).first()[0]
    assert again == 0
