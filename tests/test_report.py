"""The daily report, its name lookup, its log and its export."""

import datetime as dt

import pytest

from studgrid import runs
from studgrid.plans import report
from studgrid.session import new_run_dir
from studgrid.sources.store import TableStore
from tests.conftest import data_dir


def test_ambiguous_category_name_fails(spark):
    # 'Slope Pieces' and 'SLOPE PIECES  ' differ only by case and trailing spaces.
    with pytest.raises(report.AmbiguousNameError):
        runs.category_color_report(spark, data_dir("sf0.001"), "slope pieces", "Deep Thistle").collect()


def test_missing_name_counts_zero(spark):
    df = runs.category_color_report(spark, data_dir("sf0.001"), "No Such Category", "Deep Thistle")
    assert df.collect()[0].part_count == 0


def test_leading_space_counts_in_lookup(spark):
    cats = spark.createDataFrame([(1, "Plates "), (2, " Bricks")], "id long, name string")
    assert report.resolve_dimension_name(cats, "PLATES") == 1
    assert report.resolve_dimension_name(cats, "Bricks") is None
    assert report.resolve_dimension_name(cats, " bricks   ") == 2


def test_two_runs_append_ids_one_and_two(spark):
    base = data_dir("sf0.001")
    t = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in ("part_categories", "colors", "parts", "inventory_parts")}
    store = TableStore(spark, new_run_dir(spark, "log-test"))
    at = dt.datetime(2026, 5, 1, 10, 0, 0)
    args = (spark, t["part_categories"], t["colors"], t["parts"], t["inventory_parts"], store, "Banner Pieces", "Deep Thistle")
    first = report.daily_report_run(*args, at=at).collect()[0]
    second = report.daily_report_run(*args, at=at).collect()[0]
    assert (first.log_id, second.log_id) == (1, 2)
    assert first.report_name == "Banner Pieces Deep Thistle Count"
    assert first.report_date == at
    assert first.message == f"Number of Banner Pieces in Deep Thistle: {first.result_value}"
    assert store.read("report_log").count() == 2


def test_ambiguous_run_appends_nothing(spark):
    base = data_dir("sf0.001")
    t = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in ("part_categories", "colors", "parts", "inventory_parts")}
    store = TableStore(spark, new_run_dir(spark, "log-test"))
    with pytest.raises(report.AmbiguousNameError):
        report.daily_report_run(spark, t["part_categories"], t["colors"], t["parts"], t["inventory_parts"], store,
                                "Slope Pieces", "Deep Thistle")
    assert not store.exists("report_log")


def _log(spark):
    # Made-up log rows with awkward names: tab, quote, line break, trailing spaces, nulls.
    rows = [
        (1, "Gear Count", dt.datetime(2026, 1, 1, 10, 0, 0, 123456), 5),
        (2, "gear count  ", dt.datetime(2026, 1, 2, 10, 0, 0), 7),
        (3, 'Tab\tand "quote"', dt.datetime(2026, 1, 3, 10, 0, 0), None),
        (4, "line\nbreak", None, 3),
        (5, None, dt.datetime(2026, 1, 1, 9, 0, 0), 1),
        (6, "", dt.datetime(2026, 1, 4, 10, 0, 0), 0),
        (6, "", dt.datetime(2026, 1, 4, 10, 0, 0), 0),
    ]
    return spark.createDataFrame(rows, report.LOG_SCHEMA)


def test_history_filters_by_name_and_sorts(spark):
    rows = report.report_history(_log(spark), "GEAR COUNT").collect()
    assert [r.log_id for r in rows] == [2, 1]
    everything = report.report_history(_log(spark)).collect()
    assert everything[-1].report_date is None


def test_export_round_trip_keeps_every_value(spark):
    log = _log(spark)
    path = new_run_dir(spark, "export-test")
    report.export_report_log(log, path)
    back = report.read_report_log_export(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, log.collect()), key=repr)


def test_latest_per_name_groups_case_and_trailing_spaces(spark):
    rows = {r.report_key: r for r in report.report_latest_per_name(_log(spark)).collect()}
    gear = rows["gear count"]
    assert (gear.last_log_id, gear.last_value, gear.previous_value, gear.n_runs) == (2, 7, 5, 2)
    assert rows[""].n_runs == 1


def test_report_scan_reads_two_columns_with_the_color_filter_pushed(spark):
    import contextlib
    import io

    df = runs.category_color_report(spark, data_dir("sf0.01"), "Plate Pieces", "Vivid Walnut")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    lines = [line for line in plan.splitlines() if "inventory_parts" in line and "FileScan" in line]
    assert lines, plan
    scan = lines[0]
    assert "EqualTo(color_id,0)" in scan
    assert "ReadSchema: struct<part_num:string,color_id:bigint>" in scan


def test_link_check_aggregates_child_keys_before_joining(spark):
    import contextlib
    import io

    df = runs.check_foreign_keys(spark, data_dir("sf0.01"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "LeftAnti" not in plan
    assert "LeftOuter" in plan and "partial_count" in plan
