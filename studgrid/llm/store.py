"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from studgrid.session import new_run_dir


def stored(rows: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``rows`` once and read them back, so later steps neither repeat the work nor lose it with an executor."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.options(compression="zstd", **(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def wider(schema: StructType, **columns: str) -> StructType:
    """A copy of ``schema`` with more columns, given by name and type."""
    added = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in columns.items()))
    return StructType([*schema.fields, *added.fields])


def unused(columns: list[str], name: str) -> str:
    """``name``, numbered if needed, so that no column has it."""
    taken, free, n = {c.lower() for c in columns}, name, 1
    while free in taken:
        n += 1
        free = f"{name}_{n}"
    return free
