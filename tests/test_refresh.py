"""The whole refresh chain is rerunnable: same tables, one more log row per run."""

import datetime as dt

from studgrid.model import ALL_TABLES
from studgrid.plans.refresh import warehouse_refresh
from studgrid.session import new_run_dir
from studgrid.sources.store import TableStore
from tests.conftest import data_dir


def test_refresh_twice(spark):
    base = data_dir("sf0.001")
    t = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in ALL_TABLES}
    root = new_run_dir(spark, "wh")
    at = dt.datetime(2026, 6, 1, 10, 0)
    first = warehouse_refresh(spark, t, root, "Plate Pieces", "Vivid Walnut", at=at, existing_log=t["report_log"]).collect()
    second = warehouse_refresh(spark, t, root, "Plate Pieces", "Vivid Walnut", at=at, existing_log=t["report_log"]).collect()
    steps = [r.step for r in first]
    assert steps[0] == "clean" and steps[-1] == "report"
    assert {"load", "validate", "mart"} <= set(steps)
    strip = [(r.step, r.target, r.n_rows, r.ok) for r in first]
    assert strip == [(r.step, r.target, r.n_rows, r.ok) for r in second]
    log = TableStore(spark, root + "/log").read("report_log")
    assert log.count() == t["report_log"].count() + 2
    top = log.orderBy(log.log_id.desc()).limit(2).collect()
    assert top[0].log_id == top[1].log_id + 1
    cleaned = TableStore(spark, root + "/clean").read("themes")
    assert cleaned.where("parent_id IS NULL").count() == t["themes"].where("parent_id IS NULL").count()
