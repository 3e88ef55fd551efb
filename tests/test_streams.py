"""Streams over several files and restarts give the same result as the table at rest."""

import datetime as dt

from studgrid.plans import report
from studgrid.session import new_run_dir
from studgrid.sources.store import TableStore
from studgrid.streaming import lines_stream, report_stream


def _log_rows():
    # Made-up runs: a replayed copy, a late row, null name, null date, null value.
    d = dt.datetime
    return [
        (1, "Gear Count", d(2026, 1, 1, 10), 10),
        (2, "Gear Count", d(2026, 1, 2, 10), 20),
        (2, "Gear Count", d(2026, 1, 2, 10), 20),
        (3, "gear count ", d(2026, 1, 3, 10), 21),
        (4, "Plate Count", d(2026, 1, 3, 10), 5),
        (5, None, d(2026, 1, 4, 10), 9),
        (6, "Plate Count", None, 7),
        (7, "Gear Count", d(2025, 12, 20, 10), 100),
        (8, "Plate Count", d(2026, 2, 5, 10), None),
        (9, "Plate Count", d(2026, 2, 6, 10), 50),
        (9, "Plate Count", d(2026, 2, 6, 10), 50),
    ]


def _land(spark, folder, rows, start):
    for i, chunk in enumerate([rows[j:j + 3] for j in range(0, len(rows), 3)]):
        spark.createDataFrame(chunk, report.LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{start + i:04d}.parquet")


def _run_twice(spark, job):
    root = new_run_dir(spark, "stream-test")
    rows = _log_rows()
    _land(spark, root + "/in", rows[:6], 0)
    store = TableStore(spark, root + "/tables")
    job(report_stream.read_log_stream(spark, root + "/in", "*.parquet", 1), store, root + "/ckpt")
    _land(spark, root + "/in", rows[6:], 10)
    out = job(report_stream.read_log_stream(spark, root + "/in", "*.parquet", 1), TableStore(spark, root + "/tables"), root + "/ckpt")
    return out, spark.createDataFrame(rows, report.LOG_SCHEMA)


def test_latest_stream_equals_batch(spark):
    out, log = _run_twice(spark, report_stream.report_log_stream_latest)
    got = {r.report_key: (r.log_id, r.result_value, r.n_runs) for r in out.collect()}
    want = {r.report_key: (r.last_log_id, r.last_value, r.n_runs) for r in report.report_latest_per_name(log).collect()}
    assert got == want == {"gear count": (3, 21, 4), "plate count": (9, 50, 3)}


def test_daily_stream_updates_late_days(spark):
    out, _ = _run_twice(spark, report_stream.report_log_stream_daily_runs)
    got = {(r.report_key, r.run_date): (r.n_runs, r.total_value) for r in out.collect()}
    assert got[("gear count", dt.date(2025, 12, 20))] == (1, 100)
    assert got[("gear count", dt.date(2026, 1, 2))] == (1, 20)
    assert got[("plate count", dt.date(2026, 2, 5))] == (1, None)
    assert len(got) == 7


def test_alerts_are_corrected_by_late_rows(spark):
    out, _ = _run_twice(spark, report_stream.report_value_change_alerts)
    got = {r.log_id: (r.previous_value, r.result_value) for r in out.collect()}
    # The late run 7 (value 100) precedes run 1, so run 1 alerts against 100.
    assert got == {1: (100, 10), 2: (10, 20), 9: (5, 50)}


def test_part_totals_stream_counts_every_line(spark):
    root = new_run_dir(spark, "lines-test")
    rows = [(1, "a", 0, 2, False, None), (1, "a", 0, 2, False, None), (2, "a", 1, None, True, "u"), (3, "b", 0, 4, True, "")]
    schema = lines_stream.LINE_SPEC.schema()
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).coalesce(1).write.parquet(f"{root}/in/part-{i}.parquet")
    store = TableStore(spark, root + "/tables")
    out = lines_stream.part_quantity_stream_totals(lines_stream.read_lines_stream(spark, root + "/in", "*.parquet", 1), store, root + "/ckpt")
    got = {r.part_num: (r.n_lines, r.total_quantity, r.spare_quantity) for r in out.collect()}
    assert got == {"a": (3, 4, 0), "b": (1, 4, 4)}
