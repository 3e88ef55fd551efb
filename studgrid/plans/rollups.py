"""Part usage by category, color and year, from stored summaries that can be merged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["category_id", "color_id", "year"]
# 2**14 registers keep the estimates of distinct values within 1 % on the average.
PRECISION = 14


def usage_summaries(inventory_parts: DataFrame, parts: DataFrame, inventories: DataFrame, set_catalog: DataFrame) -> DataFrame:
    """One row per category, color and release year: lines, pieces, and sketches of the distinct parts and inventories.

    A category or year is null where the part or set is unknown.
    """
    lines = inventory_parts.groupBy("inventory_id", "part_num", "color_id").agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    years = inventories.join(set_catalog.select("set_num", "year"), "set_num").select(F.col("id").alias("inventory_id"), "year")
    categories = parts.select("part_num", F.col("part_cat_id").alias("category_id"))
    return lines.join(years, "inventory_id", "left").join(categories, "part_num", "left").groupBy(*DIMENSIONS).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("quantity").alias("quantity"),
        F.hll_sketch_agg("part_num", PRECISION).alias("parts"), F.hll_sketch_agg("inventory_id", PRECISION).alias("inventories"))


def usage_rollups(summaries: DataFrame) -> DataFrame:
    """Totals and estimated distinct counts for all eight subsets of category, color and year.

    ``level`` names a row's subset, and columns outside it are null.  Only the
    summaries are read: sums add up, and sketches merge.
    """
    level = reduce(F.concat, (F.when(F.grouping(c) == 0, f",{c}").otherwise("") for c in DIMENSIONS))
    return summaries.cube(*DIMENSIONS).agg(
        F.ltrim(level, F.lit(",")).alias("level"), F.sum("n_lines").alias("n_lines"), F.sum("quantity").alias("quantity"),
        F.hll_sketch_estimate(F.hll_union_agg("parts")).cast("double").alias("approx_parts"),
        F.hll_sketch_estimate(F.hll_union_agg("inventories")).cast("double").alias("approx_inventories"),
    ).where("n_lines IS NOT NULL").select("level", *DIMENSIONS, "n_lines", "quantity", "approx_parts", "approx_inventories")


# Reference SQL (DuckDB dialect) with exact distinct counts, which the estimates come close to.
EXACT_USAGE_ROLLUPS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(category_id) = 0 THEN 'category_id' END, CASE WHEN grouping(color_id) = 0 THEN 'color_id' END,
                 CASE WHEN grouping(year) = 0 THEN 'year' END) AS level, category_id, color_id, year,
       count(*) AS n_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       count(DISTINCT part_num) AS parts, count(DISTINCT inventory_id) AS inventories
FROM (SELECT l.*, p.part_cat_id AS category_id, s.year FROM inventory_parts l LEFT JOIN parts p ON p.part_num = l.part_num
      LEFT JOIN inventories i ON i.id = l.inventory_id LEFT JOIN set_catalog s ON s.set_num = i.set_num)
GROUP BY CUBE (category_id, color_id, year)
"""
