"""Constraint checks that return their violations as DataFrames.

Parquet tables enforce no keys, so every rule of the source model becomes a
distributed check.  Child keys are grouped before they are compared with
their parents: a hot key then costs one row per partition, and the
anti-join compares distinct keys only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studgrid.model import COMPOSITE_KEYS, LINKS, SINGLE_KEYS, Link, length_limits, required_columns
from studgrid.operators.sizing import without_matches


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame], required=None, extra=()) -> DataFrame:
    """Null cells per required column, zero counts included."""
    pairs = list(required if required is not None else required_columns(tuple(tables)))
    pairs += [p for p in extra if p not in pairs]
    by_table: dict[str, list[str]] = {}
    for t, c in pairs:
        by_table.setdefault(t, []).append(c)
    frames = []
    for t, cols in by_table.items():
        stats = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        rows = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(cols)]
        )
        frames.append(stats.select(F.lit(t).alias("table_name"), F.inline(rows)))
    return _union(frames)


def check_max_length(tables: dict[str, DataFrame], limits=None) -> DataFrame:
    """String values longer than their column's limit, reported and never cut.

    Length counts characters after trailing spaces are removed.
    """
    limits = list(limits if limits is not None else length_limits(tuple(tables)))
    by_table: dict[str, list[tuple[str, int]]] = {}
    for t, c, n in limits:
        if t in tables:
            by_table.setdefault(t, []).append((c, n))
    frames = []
    for t, cols in by_table.items():
        aggs = []
        for i, (c, n) in enumerate(cols):
            ln = F.char_length(F.rtrim(F.col(c)))
            aggs += [F.count_if(ln > n).alias(f"_o{i}"), F.max(ln).alias(f"_m{i}")]
        stats = tables[t].agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(n).cast("int").alias("max_allowed"),
                    F.col(f"_o{i}").alias("n_over"),
                    F.col(f"_m{i}").cast("int").alias("max_len"),
                )
                for i, (c, n) in enumerate(cols)
            ]
        )
        frames.append(stats.select(F.lit(t).alias("table_name"), F.inline(rows)))
    return _union(frames).where(F.col("n_over") > 0)


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are null (in any part) or held by several rows, with counts."""
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows")).where(null_part | (F.col("n_rows") > 1))


def check_primary_keys(tables: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Null or repeated single-column keys: ``(table_name, key_value, n_rows)``."""
    keys = keys if keys is not None else {t: k for t, k in SINGLE_KEYS.items() if t in tables}
    frames = [
        key_violations(tables[t], [k]).select(
            F.lit(t).alias("table_name"), F.col(k).cast("string").alias("key_value"), "n_rows"
        )
        for t, k in keys.items()
    ]
    return _union(frames)


def check_composite_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Null or repeated composite keys with the number of distinct full rows each."""
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
        .where(null_part | (F.col("n_rows") > 1))
        .select(*keys, F.col("n_rows").cast("bigint"), "n_distinct_rows")
    )


def check_composite_keys(tables: dict[str, DataFrame]) -> DataFrame:
    t, keys = next(iter(COMPOSITE_KEYS.items()))
    return check_composite_key(tables[t], list(keys))


def orphan_key_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-null child keys with no exactly equal parent, with row counts."""
    keys = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_key"))
        .agg(F.count("*").alias("n_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("_key"))
    return without_matches(keys, parents, ["_key"])


def check_link(tables: dict[str, DataFrame], link: Link) -> DataFrame:
    orphans = orphan_key_counts(
        tables[link.child_table], link.child_column, tables[link.parent_table], link.parent_column
    )
    return orphans.agg(
        F.lit(link.relation).alias("relation"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count("*").alias("n_orphan_keys"),
    )


def check_foreign_keys(tables: dict[str, DataFrame], links=LINKS) -> DataFrame:
    """Orphan rows and distinct orphan keys of every link, clean links included."""
    return _union([check_link(tables, link) for link in links])


def check_theme_parents(themes: DataFrame) -> DataFrame:
    """Themes whose non-null parent_id names no theme (loops are not looked for)."""
    ids = themes.select(F.col("id").alias("parent_id"))
    return themes.where(F.col("parent_id").isNotNull()).join(ids, "parent_id", "left_anti").select(
        "id", "name", "parent_id"
    )


# A key rendered as text converts when, after removing surrounding white
# space, it is an optional sign and digits, optionally followed by a point
# and zeros only, and fits in 64 bits.
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


def text_to_bigint(col) -> Column:
    """A text key as a 64-bit integer, or null when it does not convert."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    digits = F.regexp_replace(s, r"\.0*$", "")
    return F.when(s.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def retype_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with the text ``columns`` converted to bigint (failures become null)."""
    return df.withColumns({c: text_to_bigint(c) for c in columns})


def retype_failures(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Every value that does not convert: ``(table_name, column_name, value)``."""
    return _union(
        [
            df.where(F.col(c).isNotNull() & text_to_bigint(c).isNull()).select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value")
            )
            for c in columns
        ]
    )


def retype_report(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, converted values and failed values (nulls are neither)."""
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(columns):
        conv = text_to_bigint(c)
        aggs += [
            F.count_if(conv.isNotNull()).alias(f"_c{i}"),
            F.count_if(F.col(c).isNotNull() & conv.isNull()).alias(f"_f{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_c{i}").alias("n_converted"),
                F.col(f"_f{i}").alias("n_failed"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(
        F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"), F.inline(rows)
    ).select("table_name", "column_name", "n_rows", "n_converted", "n_failed")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the catalog's checks, generated from
# the declared model.

def _not_null_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
        for t, c in required_columns()
    ]
    return "\nUNION ALL ".join(parts)


def _max_length_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_allowed, "
        f"count(*) FILTER (WHERE length(rtrim({c})) > {n}) AS n_over, "
        f"CAST(max(length(rtrim({c}))) AS INTEGER) AS max_len FROM {t}"
        for t, c, n in length_limits()
    ]
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE n_over > 0"


def _primary_keys_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows "
        f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
        for t, k in SINGLE_KEYS.items()
    ]
    return "\nUNION ALL ".join(parts)


def _foreign_keys_sql() -> str:
    parts = [
        f"SELECT '{lk.relation}' AS relation, count(*) AS n_orphan_rows, "
        f"count(DISTINCT c.{lk.child_column}) AS n_orphan_keys FROM {lk.child_table} c "
        f"WHERE c.{lk.child_column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {lk.parent_table} p WHERE p.{lk.parent_column} = c.{lk.child_column})"
        for lk in LINKS
    ]
    return "\nUNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_MAX_LENGTH_SQL = _max_length_sql()
CHECK_PRIMARY_KEYS_SQL = _primary_keys_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

CHECK_COMPOSITE_KEYS_SQL = """
WITH d AS (SELECT inventory_id, set_num, quantity, count(*) AS n FROM inventory_sets GROUP BY ALL)
SELECT inventory_id, set_num, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM d GROUP BY inventory_id, set_num
HAVING inventory_id IS NULL OR set_num IS NULL OR sum(n) > 1
"""

CHECK_THEME_PARENTS_SQL = """
SELECT id, name, parent_id FROM themes t
WHERE parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM themes p WHERE p.id = t.parent_id)
"""
