"""Schema conformance: comparing arriving extracts with declared schemas."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

if TYPE_CHECKING:
    from studgrid.sources.store import TableStore

RESULT_SCHEMA = "table_name string, column_name string, status string, declared_type string, found_type string"


def compare_schema(table: str, declared: T.StructType, found: T.StructType) -> list[tuple]:
    """One row per column in either schema; names compare ignoring case."""
    dec = {f.name.lower(): f for f in declared.fields}
    got = {f.name.lower(): f for f in found.fields}
    rows = []
    for f in declared.fields:
        g = got.get(f.name.lower())
        if g is None:
            rows.append((table, f.name, "missing", f.dataType.simpleString(), None))
        else:
            status = "ok" if g.dataType == f.dataType else "type_mismatch"
            rows.append((table, f.name, status, f.dataType.simpleString(), g.dataType.simpleString()))
    for g in found.fields:
        if g.name.lower() not in dec:
            rows.append((table, g.name, "extra", None, g.dataType.simpleString()))
    return rows


def schema_conformance(
    spark: SparkSession, declared: dict[str, T.StructType], extracts: dict[str, DataFrame]
) -> DataFrame:
    """Status of every declared or found column of every extract (only schemas are read)."""
    rows = []
    for name, schema in declared.items():
        if name in extracts:
            rows += compare_schema(name, schema, extracts[name].schema)
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def loadable_tables(report: DataFrame) -> list[str]:
    """Tables with no missing or mismatched column (extra columns are allowed)."""
    rows = report.select("table_name", "status").distinct().collect()
    blocked = {r.table_name for r in rows if r.status in ("missing", "type_mismatch")}
    return sorted({r.table_name for r in rows} - blocked)


def load_conforming(store: "TableStore", report: DataFrame, extracts: dict[str, DataFrame]) -> list[str]:
    """Write only the extracts whose columns conform; return their names.

    Columns take their declared names (extracts may differ in case) and extra
    columns are dropped.
    """
    declared_cols: dict[str, list[str]] = {}
    for r in report.where("status = 'ok'").select("table_name", "column_name").collect():
        declared_cols.setdefault(r.table_name, []).append(r.column_name)
    loaded = []
    for name in loadable_tables(report):
        df = extracts[name]
        by_lower = {c.lower(): c for c in df.columns}
        cols = [F.col(by_lower[c.lower()]).alias(c) for c in declared_cols.get(name, [])]
        store.write(df.select(*cols), name, "create")
        loaded.append(name)
    return loaded
