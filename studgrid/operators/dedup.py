"""Repeated rows: finding them, removing exact copies, compacting replayed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConflictingCopiesError(ValueError):
    """Rows share an identity but differ in some column."""


def key_repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by several rows, with the number of distinct full rows among them.

    Nulls group together and text compares exactly.  Full rows are grouped
    first, so a key's rows are never gathered in one place.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
        .where(F.col("n_rows") > 1)
    )


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct full row (null equal to null)."""
    return df.distinct()


def conflicting_copies(df: DataFrame, key: str) -> DataFrame:
    """Identities whose rows differ in some column: ``(key, n_versions)``."""
    return (
        df.distinct()
        .groupBy(key)
        .agg(F.count("*").alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )


def compact(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, failing when copies of a key disagree."""
    bad = conflicting_copies(df, key).limit(1).collect()
    if bad:
        raise ConflictingCopiesError(f"rows with {key}={bad[0][key]} differ")
    return df.dropDuplicates([key])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the catalog's repeated-row jobs.

INVENTORY_PARTS_DUPLICATES_SQL = """
WITH d AS (
    SELECT inventory_id, part_num, color_id, is_spare, quantity, img_url, count(*) AS n
    FROM inventory_parts GROUP BY ALL
)
SELECT inventory_id, part_num, color_id, is_spare, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM d GROUP BY inventory_id, part_num, color_id, is_spare HAVING sum(n) > 1
"""

INVENTORY_PARTS_DEDUP_SQL = "SELECT DISTINCT * FROM inventory_parts"

REPORT_LOG_COMPACTION_SQL = "SELECT DISTINCT * FROM report_log"
