"""Orphan keys: listing, near-miss matching, dropping and the cascade it causes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.functions import trimmed_key
from studgrid.operators.constraints import orphan_key_counts
from studgrid.operators.sizing import without_matches


def orphan_set_keys(inventories: DataFrame, set_catalog: DataFrame, minifigs: DataFrame) -> DataFrame:
    """Distinct inventory set numbers with no catalog set, and whether each is a figure.

    A null set number is listed as its own value (it matches no set).
    """
    counts = inventories.groupBy("set_num").agg(F.count("*").alias("n_inventories"))
    orphans = without_matches(counts, set_catalog.select("set_num"), ["set_num"])
    figs = minifigs.select(F.col("fig_num").alias("set_num"), F.lit(True).alias("_fig")).where(
        F.col("set_num").isNotNull()
    ).distinct()
    return orphans.join(figs, "set_num", "left").select(
        "set_num", "n_inventories", F.coalesce("_fig", F.lit(False)).alias("is_figure")
    )


def surviving_inventories(inventories: DataFrame, set_catalog: DataFrame) -> DataFrame:
    """Inventories whose set number is null or names a catalog set exactly."""
    keep = inventories.where(F.col("set_num").isNull())
    linked = inventories.join(set_catalog.select("set_num"), "set_num", "left_semi")
    return keep.unionByName(linked).select(*inventories.columns)


CHILD_LINKS = ("inventory_parts.inventory_id", "inventory_sets.inventory_id")


def _flag_ids(df: DataFrame, flag: str) -> DataFrame:
    return df.select(F.col("id").alias("inventory_id")).where(F.col("inventory_id").isNotNull()).distinct().withColumn(flag, F.lit(True))


def orphan_cascade(
    inventories: DataFrame,
    survivors: DataFrame,
    inventory_parts: DataFrame,
    inventory_sets: DataFrame,
) -> DataFrame:
    """Child rows orphaned before and after inventories are dropped, per child link.

    Child rows are grouped by inventory id first, so each child table is
    scanned once and both counts come from one aggregation.
    """
    frames = []
    for rel, child in zip(CHILD_LINKS, (inventory_parts, inventory_sets)):
        counts = child.where(F.col("inventory_id").isNotNull()).groupBy("inventory_id").agg(
            F.count("*").alias("n")
        )
        flagged = counts.join(_flag_ids(inventories, "_all"), "inventory_id", "left").join(
            _flag_ids(survivors, "_kept"), "inventory_id", "left"
        )
        frames.append(
            flagged.agg(
                F.coalesce(F.sum(F.when(F.col("_all").isNull(), F.col("n"))), F.lit(0)).alias("b"),
                F.coalesce(F.sum(F.when(F.col("_kept").isNull(), F.col("n"))), F.lit(0)).alias("a"),
            ).select(
                F.lit(rel).alias("relation"),
                F.col("b").cast("bigint").alias("orphan_rows_before"),
                F.col("a").cast("bigint").alias("orphan_rows_after"),
                (F.col("a") - F.col("b")).cast("bigint").alias("newly_orphaned"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


# String-key links checked for near misses: (child table, child column,
# parent table, parent column).
NEAR_MISS_LINKS = (
    ("part_relationships", "child_part_num", "parts", "part_num"),
    ("part_relationships", "parent_part_num", "parts", "part_num"),
    ("elements", "part_num", "parts", "part_num"),
    ("inventory_parts", "part_num", "parts", "part_num"),
    ("inventories", "set_num", "set_catalog", "set_num"),
    ("inventory_sets", "set_num", "set_catalog", "set_num"),
)


def orphan_near_misses(tables: dict[str, DataFrame], links=NEAR_MISS_LINKS) -> DataFrame:
    """Orphan keys that match a parent once case and surrounding white space are ignored."""
    frames = []
    for ct, cc, pt, pc in links:
        orphans = orphan_key_counts(tables[ct], cc, tables[pt], pc)
        parents = (
            tables[pt]
            .where(F.col(pc).isNotNull())
            .groupBy(trimmed_key(pc).alias("_norm"))
            .agg(F.min(pc).alias("matched_key"))
        )
        frames.append(
            orphans.join(parents, trimmed_key("_key") == F.col("_norm")).select(
                F.lit(f"{ct}.{cc} -> {pt}.{pc}").alias("relation"),
                F.col("_key").alias("orphan_value"),
                "matched_key",
                F.col("n_rows").cast("bigint").alias("n_rows"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the catalog's orphan jobs.

ORPHAN_SET_KEYS_SQL = """
SELECT i.set_num, count(*) AS n_inventories,
       EXISTS (SELECT 1 FROM minifigs m WHERE m.fig_num = i.set_num) AS is_figure
FROM inventories i
WHERE NOT EXISTS (SELECT 1 FROM set_catalog s WHERE s.set_num = i.set_num)
GROUP BY i.set_num
"""

SURVIVING_INVENTORIES_SQL = """
SELECT id, version, set_num FROM inventories i
WHERE set_num IS NULL OR EXISTS (SELECT 1 FROM set_catalog s WHERE s.set_num = i.set_num)
"""


def _cascade_sql() -> str:
    parts = []
    for rel in CHILD_LINKS:
        child = rel.split(".")[0]
        parts.append(
            f"SELECT '{rel}' AS relation, "
            f"CAST(count(*) FILTER (WHERE a.id IS NULL) AS BIGINT) AS orphan_rows_before, "
            f"CAST(count(*) FILTER (WHERE s.id IS NULL) AS BIGINT) AS orphan_rows_after, "
            f"CAST(count(*) FILTER (WHERE s.id IS NULL) - count(*) FILTER (WHERE a.id IS NULL) AS BIGINT) AS newly_orphaned "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT id FROM inventories) a ON a.id = c.inventory_id "
            f"LEFT JOIN (SELECT DISTINCT id FROM ({SURVIVING_INVENTORIES_SQL})) s ON s.id = c.inventory_id "
            f"WHERE c.inventory_id IS NOT NULL"
        )
    return "\nUNION ALL ".join(parts)


ORPHAN_CASCADE_AFTER_DROP_SQL = _cascade_sql()


def _near_miss_sql() -> str:
    ws = "[ \\t\\r\\n\\f\\v]"
    norm = "lower(regexp_replace({x}, '^" + ws + "+|" + ws + "+$', '', 'g'))"
    parts = []
    for ct, cc, pt, pc in NEAR_MISS_LINKS:
        parts.append(
            f"SELECT '{ct}.{cc} -> {pt}.{pc}' AS relation, o.v AS orphan_value, k.m AS matched_key, o.n AS n_rows "
            f"FROM (SELECT c.{cc} AS v, count(*) AS n FROM {ct} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc}) GROUP BY 1) o "
            f"JOIN (SELECT {norm.format(x=pc)} AS k, min({pc}) AS m FROM {pt} WHERE {pc} IS NOT NULL GROUP BY 1) k "
            f"ON {norm.format(x='o.v')} = k.k"
        )
    return "\nUNION ALL ".join(parts)


ORPHAN_NEAR_MISS_KEYS_SQL = _near_miss_sql()
