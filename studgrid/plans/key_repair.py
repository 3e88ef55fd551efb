"""Repairing text keys that miss their parent only by case or surrounding white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.functions import trimmed_key

# Each child column with the parent columns whose keys it may hold.
TEXT_LINKS = (
    ("part_relationships", "child_part_num", (("parts", "part_num"),)),
    ("part_relationships", "parent_part_num", (("parts", "part_num"),)),
    ("elements", "part_num", (("parts", "part_num"),)),
    ("inventory_parts", "part_num", (("parts", "part_num"),)),
    ("inventory_sets", "set_num", (("set_catalog", "set_num"),)),
    ("inventory_minifigs", "fig_num", (("minifigs", "fig_num"),)),
    ("inventories", "set_num", (("set_catalog", "set_num"), ("minifigs", "fig_num"))),
)


def _kind(parents) -> str:
    return "+".join(table for table, _ in parents)


def key_outcomes(tables: dict[str, DataFrame], links=TEXT_LINKS) -> DataFrame:
    """``(child_column, key, n, outcome, parent)``: what becomes of every distinct key, and the number of its rows.

    A key is ``exact``, or ``repaired`` if one parent equals it when case and
    surrounding white space are ignored, ``ambiguous`` if several do, and
    ``missing`` if none does.  All columns are looked up in one pair of joins.
    """
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    keys = union([
        tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
        .select(F.lit(f"{table}.{column}").alias("child_column"), F.lit(_kind(parents)).alias("kind"), "key", "n")
        for table, column, parents in links])
    known = union([
        tables[table].where(F.col(column).isNotNull()).select(F.lit(_kind(parents)).alias("kind"), F.col(column).alias("key"))
        for parents in dict.fromkeys(parents for _, _, parents in links) for table, column in parents]).distinct()
    near = known.groupBy("kind", trimmed_key("key").alias("folded")).agg(F.count("*").alias("n_near"), F.min("key").alias("parent"))
    outcome = (F.when(F.col("exact"), "exact").when(F.col("n_near") == 1, "repaired")
               .when(F.col("n_near") > 1, "ambiguous").otherwise("missing"))
    return (
        keys.join(known.withColumn("exact", F.lit(True)), ["kind", "key"], "left")
        .withColumn("folded", trimmed_key("key")).join(near, ["kind", "folded"], "left")
        .select("child_column", "key", "n", outcome.alias("outcome"), "parent"))


def with_repaired_keys(rows: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
    """``rows`` with the keys of ``column`` replaced as ``repairs`` ``(_key, _parent)`` says; the rest stays."""
    return rows.join(repairs, F.col(column) == F.col("_key"), "left").withColumn(
        column, F.coalesce("_parent", column)).select(*rows.columns)


def repair_near_miss_keys(tables: dict[str, DataFrame], folder: str, links=TEXT_LINKS) -> DataFrame:
    """Write repaired copies of all child tables to ``folder``; count each column's rows by outcome.

    What became of each key is written beside them, as ``key_outcomes``.  Null
    keys stay and are not counted.  A second run on the copies repairs nothing.
    """
    outcomes = f"{folder}/key_outcomes.parquet"
    key_outcomes(tables, links).write.parquet(outcomes)
    found = next(iter(tables.values())).sparkSession.read.parquet(outcomes)
    for table in dict.fromkeys(table for table, _, _ in links):
        rows = tables[table]
        for column in (c for t, c, _ in links if t == table):
            repairs = found.where((F.col("child_column") == f"{table}.{column}") & (F.col("outcome") == "repaired"))
            rows = with_repaired_keys(rows, column, repairs.select(F.col("key").alias("_key"), F.col("parent").alias("_parent")))
        rows.write.parquet(f"{folder}/{table}.parquet")
    columns = found.sparkSession.createDataFrame([(f"{t}.{c}",) for t, c, _ in links], "child_column string")
    count = lambda name: F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("n"))), F.lit(0)).alias(f"n_{name}")
    return columns.join(found, "child_column", "left").groupBy("child_column").agg(
        *map(count, ("exact", "repaired", "ambiguous", "missing")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _repair_sql() -> str:
    folded = "lower(regexp_replace({}, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g'))"
    parts = []
    for table, column, parents in TEXT_LINKS:
        keys = " UNION ".join(f"SELECT {c} AS k FROM {t} WHERE {c} IS NOT NULL" for t, c in parents)
        parts.append(f"""
SELECT '{table}.{column}' AS child_column, count(*) FILTER (WHERE e.k IS NOT NULL) AS n_exact,
       count(*) FILTER (WHERE e.k IS NULL AND m.n = 1) AS n_repaired,
       count(*) FILTER (WHERE e.k IS NULL AND m.n > 1) AS n_ambiguous,
       count(*) FILTER (WHERE e.k IS NULL AND m.n IS NULL) AS n_missing
FROM (SELECT {column} AS v FROM {table} WHERE {column} IS NOT NULL) c
LEFT JOIN ({keys}) e ON e.k = c.v
LEFT JOIN (SELECT {folded.format('k')} AS f, count(*) AS n FROM ({keys}) GROUP BY 1) m ON m.f = {folded.format('c.v')}""")
    return "\nUNION ALL".join(parts)


REPAIR_NEAR_MISS_KEYS_SQL = _repair_sql()
