"""Dropping inventories that name no catalog set, and rechecking their children."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studgrid.operators.orphans import orphan_cascade, surviving_inventories
from studgrid.sources.store import TableStore


def delete_orphan_inventories(
    store: TableStore,
    inventories: DataFrame,
    set_catalog: DataFrame,
    inventory_parts: DataFrame,
    inventory_sets: DataFrame,
) -> DataFrame:
    """Write the surviving inventories as a new table and return them.

    The child tables are rechecked against the survivors; the per-link
    orphan counts are written beside them as ``inventories_drop_report``.
    Figure inventories are removed too, since they name no catalog set.
    """
    survivors = surviving_inventories(inventories, set_catalog)
    store.write(survivors, "inventories", "create")
    kept = store.read("inventories")
    report = orphan_cascade(inventories, kept, inventory_parts, inventory_sets)
    store.write(report, "inventories_drop_report", "create")
    return kept


# Quarantine reasons for an inventory line, in the order they are listed.
LINE_CHECKS = (
    ("unknown_inventory", "inventory_id", "inventories", "id"),
    ("unknown_part", "part_num", "parts", "part_num"),
    ("unknown_color", "color_id", "colors", "id"),
)


def line_reasons(inventory_parts: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Every line with ``reasons`` (missing inventory, part or color) and ``valid``.

    Each check finds the distinct line keys without a parent first, and only
    those keys are joined back to the lines, broadcast when provably small.
    A null key is a reason too.
    """
    from pyspark.sql import functions as F

    from studgrid.operators.sizing import cut_lineage, without_matches

    df = inventory_parts
    flags = []
    for reason, col, parent, pcol in LINE_CHECKS:
        keys = parents[parent].select(F.col(pcol).alias(col))
        distinct_keys = inventory_parts.select(col).where(F.col(col).isNotNull()).distinct()
        bad = cut_lineage(without_matches(distinct_keys, keys, [col]).withColumn(f"_{reason}", F.lit(True)))
        df = df.join(bad, col, "left")
        flags.append(F.when(F.col(col).isNull() | F.col(f"_{reason}").isNotNull(), F.lit(reason)))
    reasons = F.array_compact(F.array(*flags))
    return df.select(*inventory_parts.columns, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def inventory_parts_quarantine(store: TableStore, inventory_parts: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Write valid lines to ``inventory_parts_clean`` and the rest, with reasons, to a quarantine."""
    from pyspark.sql import functions as F

    from studgrid.operators.sizing import cut_lineage

    checked = cut_lineage(line_reasons(inventory_parts, parents))
    valid = store.stage(checked.where(F.col("valid")).select(*inventory_parts.columns), "inventory_parts_clean", "create")
    bad = store.stage(checked.where(~F.col("valid")), "inventory_parts_quarantine", "create")
    store.commit([valid, bad])
    return store.read("inventory_parts_clean").select(
        *inventory_parts.columns, F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("valid")
    ).unionByName(store.read("inventory_parts_quarantine"))


# Reference SQL (DuckDB dialect) for the line quarantine.
INVENTORY_PARTS_QUARANTINE_SQL = """
SELECT *, len(reasons) = 0 AS valid FROM (
    SELECT ip.*, list_filter([
        CASE WHEN NOT EXISTS (SELECT 1 FROM inventories i WHERE i.id = ip.inventory_id) THEN 'unknown_inventory' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM parts p WHERE p.part_num = ip.part_num) THEN 'unknown_part' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM colors c WHERE c.id = ip.color_id) THEN 'unknown_color' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM inventory_parts ip
)
"""
