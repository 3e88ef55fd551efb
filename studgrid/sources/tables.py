"""Reading the catalog's extracts, one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studgrid.model import ALL_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of an extract folder; nothing is cached or collected."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    """Read several tables of an extract folder, keyed by table name."""
    return {n: read_table(spark, base, n) for n in names}
