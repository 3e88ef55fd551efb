"""Profiles of whole tables: nulls, repeated rows, key uniqueness, text hygiene.

Each table is scanned once per profile with every measure of every column
computed in a single aggregation; the per-column results are then unpivoted
into rows.  Only one row per table ever reaches the driver (for none of the
profiles below, in fact: results stay DataFrames).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space for text profiles: space, tab and line breaks.
_WS = "[ \\t\\r\\n\\f\\x0B]"


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _column_nulls(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, n_null, n_rows) for every column of one table."""
    aggs = [F.count("*").alias("_rows")] + [
        F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    stats = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null"))
            for i, c in enumerate(df.columns)
        ]
    )
    return stats.select(
        F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"), F.inline(pairs)
    )


def null_column_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns holding nulls: ``(table_name, column_name, n_null, null_share)``."""
    per_col = _union([_column_nulls(n, df) for n, df in tables.items()])
    return per_col.where(F.col("n_null") > 0).select(
        "table_name",
        "column_name",
        "n_null",
        (F.col("n_null") / F.col("n_rows")).alias("null_share"),
    )


def source_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows, null cells, columns with nulls, has_nulls."""
    per_col = _union([_column_nulls(n, df) for n, df in tables.items()])
    return per_col.groupBy("table_name").agg(
        F.first("n_rows").alias("n_rows"),
        F.sum("n_null").cast("bigint").alias("n_null"),
        F.count_if(F.col("n_null") > 0).cast("int").alias("n_null_columns"),
        (F.sum("n_null") > 0).alias("has_nulls"),
    )


def _table_profile(name: str, df: DataFrame) -> DataFrame:
    first = df.columns[0]
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return distinct_rows.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
        F.count_distinct(first).alias("n_distinct_first"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0)).alias("_first_nulls"),
    ).select(
        "table_name",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated_rows"),
        "n_distinct_first",
        ((F.col("_first_nulls") == 0) & (F.col("n_distinct_first") == F.col("n_rows"))).alias(
            "first_is_unique"
        ),
    )


def source_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Size, repeated rows and first-column uniqueness of every table.

    Full rows are grouped once (null equal to null); the distinct first
    values are counted from those groups, which hold the same values.
    """
    return _union([_table_profile(n, df) for n, df in tables.items()])


def _length_profile(name: str, df: DataFrame) -> DataFrame | None:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return None
    aggs = []
    for i, c in enumerate(strings):
        col = F.col(c)
        aggs += [
            F.max(F.char_length(col)).alias(f"_m{i}"),
            F.count_if(col.rlike(f"^{_WS}|{_WS}$")).alias(f"_e{i}"),
            F.count_if(col.rlike("[^\\x00-\\x7F]")).alias(f"_a{i}"),
            F.count_if(col.rlike(f"^{_WS}*$")).alias(f"_b{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").cast("int").alias("max_len"),
                F.col(f"_e{i}").alias("n_edge_space"),
                F.col(f"_a{i}").alias("n_non_ascii"),
                F.col(f"_b{i}").alias("n_blank"),
            )
            for i, c in enumerate(strings)
        ]
    )
    return stats.select(F.lit(name).alias("table_name"), F.inline(rows))


def column_length_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per string column: longest value, edge white space, non-ASCII and blank values."""
    frames = [p for n, df in tables.items() if (p := _length_profile(n, df)) is not None]
    return _union(frames)


def part_material_distribution(parts: DataFrame) -> DataFrame:
    """Parts per material (null its own group) with their share of all parts."""
    groups = parts.groupBy("part_material").agg(F.count("*").alias("n_parts"))
    total = parts.select(F.count("*")).scalar()
    return groups.select("part_material", "n_parts", (F.col("n_parts") / total).alias("share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the catalog's profiles, generated from
# the declared model: one SELECT per table, unioned.

def _model():
    from studgrid.model import ALL_TABLES, SOURCE_TABLES, SPECS

    return ALL_TABLES, SOURCE_TABLES, SPECS


def _null_cells_sql(tables) -> str:
    _, _, specs = _model()
    parts = []
    for t in tables:
        for c in specs[t].column_names:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n_rows FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


def _table_profile_sql(tables) -> str:
    _, _, specs = _model()
    parts = []
    for t in tables:
        first = specs[t].column_names[0]
        parts.append(
            f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
            f"count(DISTINCT {first}) AS n_distinct_first, "
            f"count(*) FILTER (WHERE {first} IS NULL) AS first_nulls FROM {t}"
        )
    return "\nUNION ALL ".join(parts)


def _length_profile_sql(tables) -> str:
    _, _, specs = _model()
    ws = "[ \\t\\r\\n\\f\\v]"
    parts = []
    for t in tables:
        for col in specs[t].columns:
            if col.dtype != "string":
                continue
            c = col.name
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max(length({c})) AS INTEGER) AS max_len, "
                f"count(*) FILTER (WHERE regexp_matches({c}, '^{ws}|{ws}$')) AS n_edge_space, "
                f"count(*) FILTER (WHERE regexp_matches({c}, '[^\\x00-\\x7F]')) AS n_non_ascii, "
                f"count(*) FILTER (WHERE regexp_matches({c}, '^{ws}*$')) AS n_blank FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


NULL_COLUMN_COUNTS_SQL = f"""
SELECT table_name, column_name, n_null, n_null / n_rows AS null_share
FROM ({_null_cells_sql(_model()[1])}) WHERE n_null > 0
"""

SOURCE_NULL_PROFILE_SQL = f"""
SELECT table_name, max(n_rows) AS n_rows, CAST(sum(n_null) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE n_null > 0) AS INTEGER) AS n_null_columns, sum(n_null) > 0 AS has_nulls
FROM ({_null_cells_sql(_model()[1])}) GROUP BY table_name
"""

SOURCE_TABLE_PROFILE_SQL = f"""
SELECT table_name, n_rows, n_distinct_rows, n_rows - n_distinct_rows AS n_repeated_rows, n_distinct_first,
       first_nulls = 0 AND n_distinct_first = n_rows AS first_is_unique
FROM ({_table_profile_sql(_model()[0])})
"""

COLUMN_LENGTH_PROFILE_SQL = _length_profile_sql(_model()[0])

PART_MATERIAL_DISTRIBUTION_SQL = """
SELECT part_material, count(*) AS n_parts, count(*) / (SELECT count(*) FROM parts) AS share
FROM parts GROUP BY part_material
"""
