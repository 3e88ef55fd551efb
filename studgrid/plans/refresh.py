"""One rerunnable warehouse refresh: clean, load, validate, rebuild the mart, report.

Every run writes its cleaned, loaded and mart tables as new versions in the
warehouse's stores (earlier versions stay on disk, unreferenced), and adds
one row to the warehouse's report log.  Rerunning with the same extracts
gives the same tables and one more log row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from studgrid.model import LINKS, SINGLE_KEYS, COMPOSITE_KEYS, SOURCE_TABLES
from studgrid.operators.constraints import check_foreign_keys
from studgrid.operators.impute import impute_all
from studgrid.plans import loads, mart
from studgrid.plans.report import daily_report_run
from studgrid.sources.store import TableStore


def _key_columns(table: str) -> set[str]:
    cols = set()
    if table in SINGLE_KEYS:
        cols.add(SINGLE_KEYS[table])
    cols.update(COMPOSITE_KEYS.get(table, ()))
    for lk in LINKS:
        if lk.child_table == table:
            cols.add(lk.child_column)
    return cols


def warehouse_refresh(
    spark: SparkSession,
    extracts: dict[str, DataFrame],
    warehouse: str,
    category_name: str,
    color_name: str,
    at: _dt.datetime | None = None,
    existing_log: DataFrame | None = None,
    on_orphans: dict[str, str] | None = None,
) -> DataFrame:
    """Run the whole chain and return one audit row per step and table.

    Cleaning never fills key or link columns (a mean is no key); the load
    is phased and by default reports orphans on every link (``on_orphans``
    sets other policies by relation).  Only when every table has loaded do
    the new tables replace the old ones, the mart is rebuilt in report mode
    and the daily report runs and appends to the warehouse's log.  Otherwise
    the tables, the mart and the log stay as they were, and the audit says so.
    """
    clean = TableStore(spark, f"{warehouse}/clean")
    source = TableStore(spark, f"{warehouse}/source")
    mart_store = TableStore(spark, f"{warehouse}/mart")
    log_store = TableStore(spark, f"{warehouse}/log")
    audit = []

    for name in SOURCE_TABLES:
        df = extracts[name]
        n = clean.write(impute_all(df, exclude=_key_columns(name)), name, "overwrite")
        audit.append(("clean", name, n, True, None))
    cleaned = {n: clean.read(n) for n in SOURCE_TABLES}

    stamp = _dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    load_store = TableStore(spark, f"{warehouse}/loads/{stamp}")
    policy = {lk.relation: "report" for lk in LINKS} | (on_orphans or {})
    result = loads.load_phased(cleaned, load_store, policy).collect()
    for r in result:
        audit.append(("load", r.table_name, r.n_loaded, bool(r.published), f"orphans={r.n_orphan_rows}"))
    missing = sorted(set(SOURCE_TABLES) - {r.table_name for r in result if r.published})
    if missing:
        audit.append(("mart", "all", 0, False, f"earlier tables and mart kept; not loaded: {', '.join(missing)}"))
        return _audit(spark, audit)
    for name in SOURCE_TABLES:
        source.write(load_store.read(name), name, "overwrite")
    loaded = {n: source.read(n) for n in SOURCE_TABLES}

    for r in check_foreign_keys(loaded).collect():
        audit.append(("validate", r.relation, r.n_orphan_rows, r.n_orphan_rows == 0, f"keys={r.n_orphan_keys}"))

    for r in mart.build_mart(
        mart_store, loaded["colors"], loaded["part_categories"], loaded["parts"], loaded["elements"],
        loaded["inventory_parts"], loaded["part_relationships"], "report",
    ).collect():
        audit.append(("mart", r.table_name, r.n_rows, r.n_violations == 0, f"violations={r.n_violations}"))

    row = daily_report_run(
        spark, loaded["part_categories"], loaded["colors"], loaded["parts"], loaded["inventory_parts"],
        log_store, category_name, color_name, at=at, existing_log=existing_log,
    ).first()
    audit.append(("report", row.report_name, int(row.result_value), True, row.message))
    return _audit(spark, audit)


def _audit(spark: SparkSession, steps: list[tuple]) -> DataFrame:
    rows = [(i + 1, *a) for i, a in enumerate(steps)]
    return spark.createDataFrame(rows, "step_no int, step string, target string, n_rows bigint, ok boolean, detail string")
