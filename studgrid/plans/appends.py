"""Appending extracts to declared tables, each under the rules of its declaration."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studgrid.model import CATALOG_TABLES, SINGLE_KEYS, SPECS, TableSpec
from studgrid.plans.loads import conform_types


def strict_spec(table: str) -> TableSpec:
    """A table's declaration for appends: inventory lines must be complete, with part numbers of 20 characters at most."""
    spec = SPECS[table]
    if table != "inventory_parts":
        return spec
    return replace(spec, columns=tuple(
        replace(c, nullable=False, max_len=20 if c.name == "part_num" else c.max_len) for c in spec.columns))


def declare_table(spark: SparkSession, database: str, table: str, buckets: int) -> None:
    """Create an empty typed table unless it exists; one with a key is stored in buckets of it."""
    spec = SPECS[table]
    columns = ", ".join(f"`{c.name}` {c.dtype}" for c in spec.columns)
    key = SINGLE_KEYS.get(table)
    layout = f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS" if key else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet {layout}")


def repeated_keys(rows: DataFrame, stored: DataFrame, key: str, buckets: int) -> DataFrame:
    """One row ``(n_key_rows)``: rows whose key is null, or equal to that of another row or a stored one.

    The stored table's buckets are joined where they lie; only the new keys are
    shuffled to them.
    """
    known = stored.select(key).where(F.col(key).isNotNull()).groupBy(key).agg(F.lit(True).alias("_known"))
    counts = rows.select(key).repartition(buckets, key).groupBy(key).agg(F.count("*").alias("_n")).join(known, key, "left")
    wrong = F.col(key).isNull() | (F.col("_n") > 1) | F.col("_known").isNotNull()
    return counts.agg(F.coalesce(F.sum(F.when(wrong, F.col("_n"))), F.lit(0)).alias("n_key_rows"))


def append_declared(rows: DataFrame, database: str, table: str, buckets: int) -> tuple:
    """Append all rows, or none if any breaks a rule; see ``append_declared_tables`` for the result."""
    spark, spec, key, name = rows.sparkSession, strict_spec(table), SINGLE_KEYS.get(table), f"`{database}`.`{table}`"
    either = lambda tests: reduce(lambda a, b: a | b, tests, F.lit(False))
    null = either(F.col(c.name).isNull() for c in spec.columns if not c.nullable)
    long = either(F.coalesce(F.char_length(F.rtrim(c.name)) > c.max_len, F.lit(False)) for c in spec.columns if c.max_len)
    counts = rows.agg(F.count("*"), F.count_if(null), F.count_if(long)).first()
    n_key_rows = repeated_keys(rows, spark.table(name), key, buckets).first()[0] if key else 0
    fits = not (counts[1] or counts[2] or n_key_rows)
    if fits:
        typed = conform_types(rows, table).select(*spec.column_names)
        (typed.repartition(buckets, key) if key else typed).write.insertInto(name)
    return (table, *counts, n_key_rows, fits, spark.table(name).count())


def append_declared_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, buckets: int = 16) -> DataFrame:
    """``(table_name, n_rows, n_null_rows, n_overlong_rows, n_key_rows, appended, n_stored)`` for every table.

    The targets ``database.<table>`` are declared first; those that exist keep
    their rows.  A table with a null in a required column, a text over its
    limit (trailing spaces aside) or a null, repeated or stored key is refused
    as a whole, and values are never cut.  Choose ``buckets`` so that a stored
    table's bucket holds some hundred megabytes.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    outcomes = []
    for table, rows in tables.items():
        declare_table(spark, database, table, buckets)
        outcomes.append(append_declared(rows, database, table, buckets))
    return spark.createDataFrame(outcomes, "table_name string, n_rows bigint, n_null_rows bigint, n_overlong_rows bigint, "
                                           "n_key_rows bigint, appended boolean, n_stored bigint")


def _append_sql() -> str:
    rows = []
    for table in CATALOG_TABLES:
        spec, key = strict_spec(table), SINGLE_KEYS.get(table)
        null = " OR ".join(f"{c.name} IS NULL" for c in spec.columns if not c.nullable)
        long = " OR ".join([f"length(rtrim({c.name}, ' ')) > {c.max_len}" for c in spec.columns if c.max_len] or ["false"])
        repeated = f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1" if key else "false"
        rows.append(f"SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE {null}) AS n_null_rows, "
                    f"count(*) FILTER (WHERE {long}) AS n_overlong_rows, count(*) FILTER (WHERE _repeated) AS n_key_rows "
                    f"FROM (SELECT *, {repeated} AS _repeated FROM {table})")
    return ("SELECT *, n_null_rows + n_overlong_rows + n_key_rows = 0 AS appended, CASE WHEN appended THEN n_rows ELSE 0 END AS n_stored "
            f"FROM ({' UNION ALL '.join(rows)})")


# Reference SQL (DuckDB dialect): the outcome for targets that are empty.
APPEND_DECLARED_TABLES_SQL = _append_sql()
