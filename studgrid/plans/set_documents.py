"""One nested document for each set, for a catalog site or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(rows: DataFrame, key: str, to: str, name: str) -> DataFrame:
    """Names by key; of a repeated key the first name in code-point order."""
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(to)).agg(F.min("name").alias(name))


def _listed(entries: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """A sorted list of each inventory's entries; its keys come first in ``fields``."""
    return entries.groupBy("inventory_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def set_documents(set_catalog: DataFrame, themes: DataFrame, inventories: DataFrame, inventory_parts: DataFrame,
                  inventory_minifigs: DataFrame, parts: DataFrame, colors: DataFrame, minifigs: DataFrame) -> DataFrame:
    """``(set_num, name, year, theme_name, parts, figures)`` for every catalog row.

    A set's newest inventory counts, without spare parts.  Lines are summed
    for each part and color before names are joined and lists are built, so a
    list is as long as the set has different pieces.  Keys without a name keep
    their entry; a set without an inventory has empty lists.
    """
    latest = (
        inventories.join(set_catalog.select("set_num"), "set_num", "left_semi")
        .groupBy("set_num").agg(F.max(F.struct("version", "id"))["id"].alias("inventory_id")))
    wanted = latest.select("inventory_id").distinct()
    quantity = F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("quantity")
    # Sums come first: no join sees the single lines of a part that very many sets hold.
    pieces = inventory_parts.where(~F.col("is_spare")).groupBy("inventory_id", "part_num", "color_id").agg(quantity)
    pieces = (
        pieces.join(wanted, "inventory_id", "left_semi")
        .join(_names(parts, "part_num", "part_num", "part_name"), "part_num", "left")
        .join(_names(colors, "id", "color_id", "color_name"), "color_id", "left"))
    figures = (
        inventory_minifigs.groupBy("inventory_id", "fig_num").agg(quantity).join(wanted, "inventory_id", "left_semi")
        .join(_names(minifigs, "fig_num", "fig_num", "figure_name"), "fig_num", "left"))
    # A part's number and color tell its entries apart, so the names between them don't change their order.
    piece_lists = _listed(pieces.withColumn("color_id", F.col("color_id").cast("bigint")), "parts",
                          ["part_num", "part_name", "color_id", "color_name", "quantity"])
    figure_lists = _listed(figures, "figures", ["fig_num", "figure_name", "quantity"])
    full = (
        set_catalog.join(_names(themes, "id", "theme_id", "theme_name"), "theme_id", "left").join(latest, "set_num", "left")
        .join(piece_lists, "inventory_id", "left").join(figure_lists, "inventory_id", "left"))
    return full.select("set_num", "name", "year", "theme_name",
                       *(F.coalesce(c, F.array().cast(full.schema[c].dataType)).alias(c) for c in ("parts", "figures")))


def publish_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON object for each document and line, nulls included, and read them back."""
    documents.write.option("ignoreNullFields", "false").json(path)
    return documents.sparkSession.read.schema(documents.schema).option("mode", "FAILFAST").json(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

SET_DOCUMENTS_SQL = """
WITH latest AS (
    SELECT set_num, id FROM inventories
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id DESC NULLS LAST) = 1
), part_names AS (SELECT part_num, min(name) AS name FROM parts GROUP BY 1
), color_names AS (SELECT id, min(name) AS name FROM colors GROUP BY 1
), figure_names AS (SELECT fig_num, min(name) AS name FROM minifigs GROUP BY 1
), theme_names AS (SELECT id, min(name) AS name FROM themes GROUP BY 1
), pieces AS (
    SELECT inventory_id, part_num, color_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
    FROM inventory_parts WHERE NOT is_spare GROUP BY ALL
), figures AS (
    SELECT inventory_id, fig_num, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
    FROM inventory_minifigs GROUP BY ALL
), piece_lists AS (
    SELECT inventory_id, list({'part_num': p.part_num, 'part_name': n.name, 'color_id': CAST(color_id AS BIGINT),
                               'color_name': c.name, 'quantity': quantity}
                              ORDER BY p.part_num NULLS FIRST, color_id NULLS FIRST) AS parts
    FROM pieces p LEFT JOIN part_names n USING (part_num) LEFT JOIN color_names c ON c.id = color_id GROUP BY 1
), figure_lists AS (
    SELECT inventory_id, list({'fig_num': f.fig_num, 'figure_name': n.name, 'quantity': quantity}
                              ORDER BY f.fig_num NULLS FIRST) AS figures
    FROM figures f LEFT JOIN figure_names n USING (fig_num) GROUP BY 1
)
SELECT s.set_num, s.name, s.year, t.name AS theme_name, coalesce(p.parts, []) AS parts, coalesce(f.figures, []) AS figures
FROM set_catalog s LEFT JOIN theme_names t ON t.id = s.theme_id LEFT JOIN latest l ON l.set_num = s.set_num
LEFT JOIN piece_lists p ON p.inventory_id = l.id LEFT JOIN figure_lists f ON f.inventory_id = l.id
"""
