"""Which pieces sets are made of: part lists of nested sets and figures, stock coverage, and the usage fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.operators.sizing import cut_lineage
from studgrid.plans.catalog import latest_inventory_per_set

_PIECE = ["part_num", "color_id"]


def figure_inventory_summary(inventory_minifigs: DataFrame, inventories: DataFrame, minifigs: DataFrame) -> DataFrame:
    """Per inventory: its different figures, those that no figure table knows, all figures and their declared pieces.

    Repeated rows each count; null quantities and null declared pieces don't.
    """
    known = minifigs.select("fig_num", F.coalesce("num_parts", F.lit(0)).alias("pieces"), F.lit(True).alias("known"))
    per_figure = inventory_minifigs.groupBy("inventory_id", "fig_num").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    per_inventory = per_figure.join(known, "fig_num", "left").groupBy("inventory_id").agg(
        F.count("*").alias("n_figures"),
        F.count_if(F.col("known").isNull()).alias("n_unknown_figures"),
        F.sum("quantity").alias("total_quantity"),
        F.coalesce(F.sum(F.col("quantity") * F.col("pieces")), F.lit(0)).alias("declared_pieces"),
    )
    named = inventories.select(F.col("id").alias("inventory_id"), "set_num")
    return per_inventory.join(named, "inventory_id", "left").select(
        "inventory_id", "set_num", "n_figures", "n_unknown_figures", "total_quantity", "declared_pieces")


def _reaching_a_loop(edges: DataFrame) -> DataFrame:
    """Every ``parent`` from which a path leads into a loop.

    Edges to nodes without children of their own are taken away, level by
    level; those that never go lead into a loop.
    """
    left = edges.select("parent", "child")
    n = left.count()
    while n:
        left = cut_lineage(left.join(left.select(F.col("parent").alias("child")).distinct(), "child", "left_semi"))
        before, n = n, left.count()
        if n == before:
            break
    return left.select("parent").distinct()


def _multiples(edges: DataFrame) -> DataFrame:
    """``(root, node, times)``: how often each root holds a node, over paths of any length.  ``edges`` have no loops."""
    reached = level = cut_lineage(edges.select(F.col("parent").alias("root"), F.col("child").alias("node"), "times"))
    below = edges.select(F.col("parent").alias("node"), "child", F.col("times").alias("each"))
    while not level.isEmpty():
        level = cut_lineage(
            level.join(below, "node").groupBy("root", F.col("child").alias("node")).agg(F.sum(F.col("times") * F.col("each")).alias("times")))
        reached = reached.unionByName(level)
    return reached


def set_bill_of_materials(set_catalog: DataFrame, inventories: DataFrame, inventory_sets: DataFrame,
                          inventory_minifigs: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """``(set_num, part_num, color_id, quantity)``: all pieces of a set, its figures and nested sets included.

    Each set or figure counts with its latest inventory; spare lines and null
    quantities don't count.  A set that holds itself through nesting, or holds
    such a set, has no rows.

    How often a set holds another is worked out first, on the few nesting rows
    alone; whole part lists are then joined once, whatever the depth.
    """
    sets = set_catalog.select("set_num").distinct()
    latest = latest_inventory_per_set(inventories).select("set_num", "inventory_id")
    lines = inventory_parts.where("is_spare = false AND quantity IS NOT NULL").groupBy("inventory_id", *_PIECE).agg(
        F.sum("quantity").alias("quantity"))
    of_sets = latest.join(sets, "set_num", "left_semi")
    figures = inventory_minifigs.where("quantity IS NOT NULL").groupBy("inventory_id", "fig_num").agg(F.sum("quantity").alias("times"))
    within = of_sets.select("set_num", "inventory_id", F.lit(1).cast("bigint").alias("times")).unionByName(
        of_sets.join(figures, "inventory_id").drop("inventory_id")
        .join(latest.withColumnRenamed("set_num", "fig_num"), "fig_num").select("set_num", "inventory_id", "times"))
    own = within.join(lines, "inventory_id").groupBy("set_num", *_PIECE).agg(F.sum(F.col("times") * F.col("quantity")).alias("quantity"))

    nested = inventory_sets.where("quantity IS NOT NULL").join(sets, "set_num", "left_semi").groupBy(
        "inventory_id", F.col("set_num").alias("child")).agg(F.sum("quantity").alias("times"))
    edges = cut_lineage(nested.join(of_sets, "inventory_id").select(F.col("set_num").alias("parent"), "child", "times"))
    loops = cut_lineage(_reaching_a_loop(edges))
    multiples = _multiples(edges.join(loops, "parent", "left_anti"))
    own = cut_lineage(own)
    inherited = multiples.join(own.withColumnRenamed("set_num", "node"), "node").select(
        F.col("root").alias("set_num"), *_PIECE, (F.col("times") * F.col("quantity")).alias("quantity"))
    return (
        own.join(loops.withColumnRenamed("parent", "set_num"), "set_num", "left_anti").unionByName(inherited)
        .groupBy("set_num", *_PIECE).agg(F.sum("quantity").alias("quantity"))
    )


def buildable_sets(set_catalog: DataFrame, inventories: DataFrame, inventory_parts: DataFrame, owned: DataFrame | None = None) -> DataFrame:
    """``(set_num, needed_pieces, available_pieces, coverage, buildable)``: what an owner's pieces cover of every set.

    ``owned`` has a ``set_num`` for each set owned, repeated if owned more than
    once; by default every set of the latest year.  Each set counts with its
    latest inventory, spares left out, and is judged alone against all pieces.
    A set without pieces has no row.
    """
    if owned is None:
        last = set_catalog.agg(F.max("year").alias("year"))
        owned = set_catalog.join(last, "year", "left_semi").select("set_num")
    pieces = inventory_parts.where("is_spare = false AND quantity > 0").groupBy("inventory_id", *_PIECE).agg(F.sum("quantity").alias("needed"))
    of_sets = latest_inventory_per_set(inventories).select("set_num", "inventory_id").join(pieces, "inventory_id").drop("inventory_id")
    copies = owned.groupBy("set_num").agg(F.count("*").alias("copies"))
    stock = of_sets.join(copies, "set_num").groupBy(*_PIECE).agg(F.sum(F.col("needed") * F.col("copies")).alias("stock"))
    covered = F.least("needed", F.coalesce("stock", F.lit(0)))
    return (
        of_sets.join(set_catalog.select("set_num"), "set_num", "left_semi").join(stock, _PIECE, "left")
        .groupBy("set_num").agg(F.sum("needed").alias("needed_pieces"), F.sum(covered).alias("available_pieces"))
        .withColumn("coverage", F.col("available_pieces") / F.col("needed_pieces"))
        .withColumn("buildable", F.col("available_pieces") == F.col("needed_pieces"))
    )


def fact_part_usage(inventory_parts: DataFrame, inventories: DataFrame, set_catalog: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per part, inventory color, release year and theme, with lines, pieces and spare pieces.

    Every inventory line counts once.  Year and theme are those of the set that
    its inventory names, and null without such a set; the category is the
    part's, and null for an unknown part.  Lines are summed for each inventory
    before they meet any other table.
    """
    spare = F.when(F.col("is_spare"), F.col("quantity"))
    lines = inventory_parts.groupBy("inventory_id", *_PIECE).agg(
        F.count("*").alias("n"), F.sum("quantity").alias("q"), F.sum(spare).alias("s"))
    released = inventories.join(set_catalog.select("set_num", "year", "theme_id"), "set_num").select(
        F.col("id").alias("inventory_id"), "year", "theme_id")
    usage = lines.join(released, "inventory_id", "left").groupBy(*_PIECE, "year", "theme_id").agg(
        F.sum("n").alias("n_lines"), F.coalesce(F.sum("q"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum("s"), F.lit(0)).alias("spare_quantity"))
    return usage.join(parts.select("part_num", F.col("part_cat_id").alias("category_id")), "part_num", "left").select(
        *_PIECE, "year", "theme_id", "category_id", "n_lines", "quantity", "spare_quantity")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

FIGURE_INVENTORY_SUMMARY_SQL = """
SELECT m.inventory_id, min(i.set_num) AS set_num, count(DISTINCT m.fig_num) AS n_figures,
       count(DISTINCT m.fig_num) FILTER (WHERE f.fig_num IS NULL) AS n_unknown_figures,
       CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(m.quantity * f.num_parts), 0) AS BIGINT) AS declared_pieces
FROM inventory_minifigs m LEFT JOIN inventories i ON i.id = m.inventory_id LEFT JOIN minifigs f ON f.fig_num = m.fig_num
GROUP BY m.inventory_id
"""

_LATEST = """
    SELECT set_num, id FROM inventories
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id DESC) = 1
"""

# A path that comes back to a set it has passed marks that set's loop.
SET_BILL_OF_MATERIALS_SQL = f"""
WITH RECURSIVE latest AS ({_LATEST}),
nested AS (
    SELECT l.set_num AS parent, n.set_num AS child, n.quantity AS times
    FROM inventory_sets n JOIN latest l ON l.id = n.inventory_id
    WHERE n.quantity IS NOT NULL AND n.set_num IN (SELECT set_num FROM set_catalog)
      AND l.set_num IN (SELECT set_num FROM set_catalog)
), walks(root, node, times, seen, loops) AS (
    SELECT DISTINCT set_num, set_num, CAST(1 AS BIGINT), [set_num], false FROM set_catalog
    UNION ALL
    SELECT w.root, n.child, w.times * n.times, list_append(w.seen, n.child), list_contains(w.seen, n.child)
    FROM walks w JOIN nested n ON n.parent = w.node WHERE NOT w.loops
), within AS (
    SELECT root, l.id AS inventory_id, times FROM walks w JOIN latest l ON l.set_num = w.node
    WHERE root NOT IN (SELECT root FROM walks WHERE loops)
), holders AS (
    SELECT * FROM within
    UNION ALL
    SELECT w.root, l.id, w.times * m.quantity FROM within w
    JOIN inventory_minifigs m ON m.inventory_id = w.inventory_id AND m.quantity IS NOT NULL JOIN latest l ON l.set_num = m.fig_num
)
SELECT h.root AS set_num, p.part_num, p.color_id, CAST(sum(h.times * p.quantity) AS BIGINT) AS quantity
FROM holders h JOIN inventory_parts p ON p.inventory_id = h.inventory_id
WHERE p.is_spare = false AND p.quantity IS NOT NULL GROUP BY 1, 2, 3
"""

BUILDABLE_SETS_SQL = f"""
WITH latest AS ({_LATEST}),
needs AS (
    SELECT s.set_num, s.year, p.part_num, p.color_id, sum(p.quantity) AS needed
    FROM set_catalog s JOIN latest l ON l.set_num = s.set_num JOIN inventory_parts p ON p.inventory_id = l.id
    WHERE p.is_spare = false AND p.quantity > 0 GROUP BY ALL
), stock AS (
    SELECT part_num, color_id, sum(needed) AS stock FROM needs WHERE year = (SELECT max(year) FROM set_catalog) GROUP BY ALL
)
SELECT n.set_num, CAST(sum(needed) AS BIGINT) AS needed_pieces, CAST(sum(least(needed, coalesce(stock, 0))) AS BIGINT) AS available_pieces,
       CAST(available_pieces AS DOUBLE) / needed_pieces AS coverage, available_pieces = needed_pieces AS buildable
FROM needs n LEFT JOIN stock k ON k.part_num = n.part_num AND k.color_id = n.color_id GROUP BY n.set_num
"""

FACT_PART_USAGE_SQL = """
SELECT p.part_num, p.color_id, s.year, s.theme_id, any_value(c.part_cat_id) AS category_id, count(*) AS n_lines,
       CAST(coalesce(sum(p.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(p.quantity) FILTER (WHERE p.is_spare), 0) AS BIGINT) AS spare_quantity
FROM inventory_parts p LEFT JOIN inventories i ON i.id = p.inventory_id LEFT JOIN set_catalog s ON s.set_num = i.set_num
LEFT JOIN parts c ON c.part_num = p.part_num
GROUP BY p.part_num, p.color_id, s.year, s.theme_id
"""
