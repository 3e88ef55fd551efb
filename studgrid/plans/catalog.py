"""Catalog analytics over sets, inventories, colors, parts and themes.

The inventory line table is by far the largest and is skewed (a dozen hot
parts and one hot color hold a large share of its rows).  Every job below
aggregates lines to the coarsest key it needs before joining them to
anything, so joins see one row per (inventory, color), (part, color) and so
on, and partial aggregation absorbs the hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studgrid.operators.ranking import (
    hashed_uniform,
    nearest_rank_values,
    top_k_with_ties,
    value_histogram,
)
from studgrid.operators.sizing import cut_lineage, without_matches


def _zero(c: str):
    """A count or sum that is 0 when absent."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _version_order(version: str = "version", id_col: str = "id"):
    """Orders inventories by version (null lowest), then id."""
    return F.struct(F.col(version).isNotNull().alias("_has"), F.col(version).alias("_v"), F.col(id_col).alias("_id"))


def latest_inventory_per_set(inventories: DataFrame) -> DataFrame:
    """Per set number: the inventory with the greatest version (null lowest, ties to the greater id)."""
    return (
        inventories.groupBy("set_num")
        .agg(F.max(_version_order()).alias("_best"), F.count("*").alias("n_versions"))
        .select(
            "set_num",
            F.col("_best._id").alias("inventory_id"),
            F.col("_best._v").alias("version"),
            "n_versions",
        )
    )


def _set_inventories(set_catalog: DataFrame, inventories: DataFrame) -> DataFrame:
    """(set_num, inventory_id) of the latest inventory of every catalog set that has one."""
    latest = latest_inventory_per_set(
        inventories.join(set_catalog.select("set_num"), "set_num", "left_semi")
    )
    return latest.select("set_num", "inventory_id")


def _non_spare_totals(inventory_parts: DataFrame) -> DataFrame:
    """Summed non-null quantity of non-spare lines per inventory."""
    return (
        inventory_parts.where((F.col("is_spare") == F.lit(False)) & F.col("quantity").isNotNull())
        .groupBy("inventory_id")
        .agg(F.sum("quantity").alias("counted"))
    )


def set_piece_count_reconciliation(
    set_catalog: DataFrame, inventories: DataFrame, inventory_parts: DataFrame
) -> DataFrame:
    """Declared piece count against non-spare pieces of the latest inventory, per set."""
    inv = _set_inventories(set_catalog, inventories)
    counted = _non_spare_totals(inventory_parts)
    rows = (
        set_catalog.select("set_num", F.col("num_parts").alias("declared_parts"))
        .join(inv, "set_num", "left")
        .join(counted, "inventory_id", "left")
    )
    counted_parts = F.when(F.col("inventory_id").isNotNull(), F.coalesce("counted", F.lit(0))).cast("bigint")
    diff = counted_parts - F.col("declared_parts")
    return rows.select(
        "set_num",
        "inventory_id",
        "declared_parts",
        counted_parts.alias("counted_parts"),
        diff.alias("difference"),
        (diff == 0).alias("matches"),
    )


def theme_set_summary(set_catalog: DataFrame, themes: DataFrame) -> DataFrame:
    """Sets and declared pieces per (theme, year), with the theme's name."""
    groups = set_catalog.groupBy("theme_id", "year").agg(
        F.count("*").alias("n_sets"),
        F.coalesce(F.sum("num_parts"), F.lit(0)).cast("bigint").alias("declared_parts"),
    )
    names = themes.select(F.col("id").alias("theme_id"), F.col("name").alias("theme_name"))
    return groups.join(names, "theme_id", "left").select(
        "theme_id", "year", "theme_name", "n_sets", "declared_parts"
    )


def color_trend_by_year(set_catalog: DataFrame, inventories: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Non-spare pieces per (release year, color), with each color's share of the year."""
    per_inv = (
        inventory_parts.where((F.col("is_spare") == F.lit(False)) & F.col("quantity").isNotNull())
        .groupBy("inventory_id", "color_id")
        .agg(F.sum("quantity").alias("q"))
    )
    years = (
        inventories.select(F.col("id").alias("inventory_id"), "set_num")
        .join(set_catalog.where(F.col("year").isNotNull()).select("set_num", "year"), "set_num")
    )
    by_year_color = (
        per_inv.join(years, "inventory_id")
        .groupBy("year", "color_id")
        .agg(F.count_distinct("set_num").alias("n_sets"), F.sum("q").cast("bigint").alias("quantity"))
    )
    # A year holds at most one row per color, so this window stays small.
    year_q = F.sum("quantity").over(Window.partitionBy("year"))
    return by_year_color.select(
        "year", "color_id", "n_sets", "quantity", F.when(year_q != 0, F.col("quantity") / year_q).alias("share")
    )


def top_parts_per_category(parts: DataFrame, inventory_parts: DataFrame, k: int = 5) -> DataFrame:
    """The k most used parts of each category by total quantity, ties at the boundary kept."""
    totals = inventory_parts.groupBy("part_num").agg(F.sum("quantity").alias("total"))
    ranked = totals.join(parts.select("part_num", "part_cat_id"), "part_num").where(F.col("total") > 0)
    top = top_k_with_ties(ranked, ["part_cat_id"], "total", k, "part_num", rank_col="part_rank")
    return top.select("part_cat_id", "part_num", F.col("total").cast("bigint"), F.col("part_rank").cast("int"))


def set_color_palette(set_catalog: DataFrame, inventories: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Colors of each set's latest inventory: count, dominant color and its share."""
    inv = _set_inventories(set_catalog, inventories)
    per_color = (
        inventory_parts.where((F.col("is_spare") == F.lit(False)) & F.col("quantity").isNotNull())
        .groupBy("inventory_id", "color_id")
        .agg(F.sum("quantity").alias("q"))
    )
    palette = per_color.groupBy("inventory_id").agg(
        F.count("*").alias("n_colors"),
        F.max(F.struct(F.col("q"), (-F.col("color_id")).alias("neg_id"))).alias("_top"),
        F.sum("q").alias("_total"),
    )
    share = F.when(F.col("_total") != 0, F.col("_top.q") / F.col("_total"))
    return inv.join(palette, "inventory_id", "left").select(
        "set_num",
        "inventory_id",
        F.coalesce("n_colors", F.lit(0)).cast("bigint").alias("n_colors"),
        (-F.col("_top.neg_id")).alias("dominant_color_id"),
        share.alias("dominant_share"),
    )


def color_usage_summary(colors: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Per color (used or not): lines, distinct parts and inventories, total and spare quantity."""
    stats = inventory_parts.groupBy("color_id").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("part_num").alias("n_parts"),
        F.count_distinct("inventory_id").alias("n_inventories"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.when(F.col("is_spare") == F.lit(True), F.col("quantity"))).alias("spare_quantity"),
    )
    return colors.select(F.col("id").alias("color_id"), F.col("name").alias("color_name")).join(
        stats, "color_id", "left"
    ).select(
        "color_id", "color_name", _zero("n_lines"),
        _zero("n_parts"),
        _zero("n_inventories"),
        _zero("total_quantity"),
        _zero("spare_quantity"),
    )


def category_part_summary(part_categories: DataFrame, parts: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Per category: catalog parts, parts used in inventories, total quantity, colors seen."""
    pairs = inventory_parts.groupBy("part_num", "color_id").agg(F.sum("quantity").alias("q"))
    cat_of = parts.select("part_num", F.col("part_cat_id").alias("category_id"))
    used = pairs.join(cat_of, "part_num").groupBy("category_id").agg(
        F.count_distinct("part_num").alias("n_used_parts"),
        F.sum("q").alias("total_quantity"),
        F.count_distinct("color_id").alias("n_colors"),
    )
    n_parts = cat_of.groupBy("category_id").agg(F.count("*").alias("n_parts"))
    cats = part_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (
        cats.join(n_parts, "category_id", "left")
        .join(used, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            _zero("n_parts"),
            _zero("n_used_parts"),
            _zero("total_quantity"),
            _zero("n_colors"),
        )
    )


def element_inventory_color_gaps(parts: DataFrame, elements: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """(part, color) pairs used in inventories of known parts that have no element."""
    pairs = (
        inventory_parts.groupBy("part_num", "color_id")
        .agg(F.count("*").alias("n_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"))
        .join(parts.select("part_num"), "part_num", "left_semi")
    )
    return without_matches(pairs, elements, ["part_num", "color_id"])


def minifig_inventory_summary(minifigs: DataFrame, inventories: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Per figure: its inventories and their non-spare pieces against the declared count."""
    counted = _non_spare_totals(inventory_parts)
    per_fig = (
        inventories.select(F.col("id").alias("inventory_id"), F.col("set_num").alias("fig_num"))
        .join(minifigs.select("fig_num"), "fig_num", "left_semi")
        .join(counted, "inventory_id", "left")
        .groupBy("fig_num")
        .agg(F.count("*").alias("n_inventories"), F.sum("counted").alias("counted_parts"))
    )
    rows = minifigs.select("fig_num", F.col("num_parts").alias("declared_parts")).join(per_fig, "fig_num", "left")
    counted_parts = F.coalesce("counted_parts", F.lit(0)).cast("bigint")
    return rows.select(
        "fig_num",
        _zero("n_inventories"),
        counted_parts.alias("counted_parts"),
        "declared_parts",
        (counted_parts - F.col("declared_parts")).alias("difference"),
    )


def inventory_version_diff(inventories: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Per set with several inventories: (part, color) quantities that differ between
    the first and the latest version."""
    ends = (
        inventories.groupBy("set_num")
        .agg(
            F.min(_version_order()).alias("_first"),
            F.max(_version_order()).alias("_last"),
            F.count("*").alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .select(
            "set_num",
            F.col("_first._id").alias("first_inventory_id"),
            F.col("_last._id").alias("latest_inventory_id"),
        )
    )
    version = lambda column, latest: F.struct(F.col(column).alias("inventory_id"), F.lit(latest).alias("_latest"))
    versions = ends.where(F.col("set_num").isNotNull()).select("*", F.inline(F.array(
        version("first_inventory_id", False), version("latest_inventory_id", True))))
    quantity = lambda latest: F.coalesce(
        F.sum(F.when(F.col("_latest") == latest, F.col("quantity"))), F.lit(0)).cast("bigint")
    # Few inventories are an end of a history, so the lines of all others go before the aggregation.
    return (
        inventory_parts.select("inventory_id", "part_num", "color_id", "quantity")
        .join(versions, "inventory_id")
        .groupBy("set_num", "part_num", "color_id", "first_inventory_id", "latest_inventory_id")
        .agg(quantity(False).alias("first_quantity"), quantity(True).alias("latest_quantity"))
        .where("first_quantity <> latest_quantity")
        .withColumn("quantity_change", F.col("latest_quantity") - F.col("first_quantity"))
    )


def inventories_per_set(inventories: DataFrame) -> DataFrame:
    """Inventory rows per set number, largest first, then set number."""
    return (
        inventories.groupBy("set_num")
        .agg(F.count("*").alias("count_in_inventories"))
        .orderBy(F.desc("count_in_inventories"), F.asc("set_num"))
    )


def sets_per_inventory(inventory_sets: DataFrame) -> DataFrame:
    """Nested-set rows per inventory, largest first, then inventory id."""
    return (
        inventory_sets.groupBy("inventory_id")
        .agg(F.count("*").alias("usage_count"))
        .orderBy(F.desc("usage_count"), F.asc("inventory_id"))
    )


# A valid color code: exactly six characters from 0-9 and A-F.
_RGB = "^[0-9A-F]{6}\\z"


def rgb_code_check(colors: DataFrame) -> DataFrame:
    """Colors whose code is not six upper-case hex digits, with a fix where only case is wrong."""
    rgb = F.col("rgb")
    issue = (
        F.when(rgb.isNull(), F.lit("missing"))
        .when(F.upper(rgb).rlike(_RGB), F.lit("lower_case"))
        .otherwise(F.lit("invalid"))
    )
    return colors.where(rgb.isNull() | ~rgb.rlike(_RGB)).select(
        "id",
        "rgb",
        issue.alias("issue"),
        F.when(issue == "lower_case", F.upper(rgb)).alias("normalized"),
    )


def theme_name_repeats(themes: DataFrame) -> DataFrame:
    """Names (trimmed, lower-cased) used by several themes, with their ids ascending."""
    from studgrid.functions import trimmed_key

    keyed = themes.where(F.col("name").isNotNull()).select(trimmed_key("name").alias("name_key"), "id")
    return (
        keyed.groupBy("name_key")
        .agg(F.count("*").alias("n_themes"), F.sort_array(F.collect_list("id")).alias("theme_ids"))
        .where(F.col("n_themes") >= 2)
    )


def quantity_outlier_lines(inventory_parts: DataFrame, factor: float = 20, floor: float = 50) -> DataFrame:
    """Lines whose quantity exceeds both ``factor`` x the part's lower median and ``floor``.

    The median comes from a per-part histogram of quantities (exact, and
    small however many lines a hot part has).  Only lines above ``floor``
    can qualify, so that filter is applied at the scan before any join.
    """
    hist = value_histogram(inventory_parts, ["part_num"], "quantity")
    medians = nearest_rank_values(hist, ["part_num"], "quantity", {"part_median": 0.5}).select(
        "part_num", F.col("part_median").cast("int").alias("part_median")
    )
    big = inventory_parts.where(F.col("quantity") > F.lit(floor))
    return big.join(medians, "part_num").where(
        F.col("quantity") > F.lit(factor) * F.col("part_median")
    ).select(*inventory_parts.columns, "part_median")


def approx_distinct_parts_by_color(inventory_parts: DataFrame) -> DataFrame:
    """Distinct parts per color, counted from distinct (color, part) pairs.

    The pairs are few beside the lines and spread a hot color over all
    tasks, so the exact count costs no more than a sketch of each color.
    """
    pairs = inventory_parts.where("part_num IS NOT NULL").groupBy("color_id", "part_num").agg(F.count("*").alias("_n"))
    return pairs.groupBy("color_id").agg(F.count("*").cast("double").alias("approx_parts"))


def approx_heavy_hitter_parts(inventory_parts: DataFrame, phi: float = 0.01) -> DataFrame:
    """Parts holding at least ``phi`` of all lines, with their line counts.

    Counts come from one partially aggregated pass (exact, so well inside
    any error bound); the total is summed from those counts, so the line
    table is scanned once.
    """
    counts = cut_lineage(inventory_parts.groupBy("part_num").agg(F.count("*").alias("approx_lines")))
    total = counts.select(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(str(phi)).cast("decimal(12,10)") * total)


def approx_quantity_percentiles_by_category(parts: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of line quantities per part category.

    Lines are first reduced to a (part, quantity) histogram, joined to the
    part's category and merged per (category, quantity); the nearest-rank
    values are read from cumulative counts, so the answer is exact.
    """
    hist = value_histogram(inventory_parts, ["part_num"], "quantity")
    by_cat = (
        hist.join(parts.select("part_num", "part_cat_id"), "part_num")
        .groupBy("part_cat_id", "quantity")
        .agg(F.sum("_cnt").alias("_cnt"))
    )
    stats = nearest_rank_values(by_cat, ["part_cat_id"], "quantity", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return stats.select(
        "part_cat_id",
        F.col("n").cast("bigint").alias("n"),
        F.col("p50").cast("int"),
        F.col("p90").cast("int"),
        F.col("p99").cast("int"),
    )


def sample_lines(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability ``fraction``.

    The coin for a row is a hash of the seed and the row's file name and position
    in that file, wherever the table lies, so repeated rows are drawn independently and the sample
    does not depend on how the scan is split into tasks or ordered.
    """
    located = df.select("*", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.row_index").alias("_i"))
    coin = hashed_uniform([F.col("_f"), F.col("_i")], seed)
    return located.where(coin < F.lit(fraction)).select(*df.columns)


def color_year_range_check(colors: DataFrame, set_catalog: DataFrame, inventories: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Each color's declared first and last year against the years it is seen in sets.

    A color is seen in a year when a line of that color belongs to an
    inventory of a catalog set released that year (every version, spares
    included).  Lines are reduced to (inventory, color) pairs before the
    joins.  ``status`` is 'unused' (never seen), 'undeclared' (years
    missing), 'ok' (seen years inside the declared range) or 'outside'.
    """
    seen = (
        inventory_parts.select("inventory_id", "color_id").distinct()
        .join(inventories.select(F.col("id").alias("inventory_id"), "set_num"), "inventory_id")
        .join(set_catalog.where(F.col("year").isNotNull()).select("set_num", "year"), "set_num")
        .groupBy("color_id")
        .agg(F.min("year").alias("first_seen"), F.max("year").alias("last_seen"))
    )
    rows = colors.select(F.col("id").alias("color_id"), "name", "y1", "y2").join(seen, "color_id", "left")
    status = (
        F.when(F.col("first_seen").isNull(), F.lit("unused"))
        .when(F.col("y1").isNull() | F.col("y2").isNull(), F.lit("undeclared"))
        .when((F.col("first_seen") >= F.col("y1")) & (F.col("last_seen") <= F.col("y2")), F.lit("ok"))
        .otherwise(F.lit("outside"))
    )
    return rows.select(
        "color_id",
        "name",
        F.col("y1").alias("declared_first"),
        F.col("y2").alias("declared_last"),
        "first_seen",
        "last_seen",
        status.alias("status"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states each job's answer on whole tables; the tests compare the jobs with it.

_LATEST_OF_CATALOG_SETS = """
    SELECT set_num, id FROM (
        SELECT i.*, row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id DESC) AS rn
        FROM inventories i WHERE set_num IN (SELECT set_num FROM set_catalog)
    ) WHERE rn = 1
"""

LATEST_INVENTORY_PER_SET_SQL = """
SELECT set_num, id AS inventory_id, version, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id DESC) AS rn,
           count(*) OVER (PARTITION BY set_num) AS n_versions
    FROM inventories
) WHERE rn = 1
"""

SET_PIECE_COUNT_RECONCILIATION_SQL = f"""
WITH lat AS ({_LATEST_OF_CATALOG_SETS}),
cnt AS (SELECT inventory_id, sum(quantity) AS q FROM inventory_parts
        WHERE is_spare = false AND quantity IS NOT NULL GROUP BY 1),
r AS (
    SELECT s.set_num, l.id AS inventory_id, s.num_parts AS declared_parts,
           CAST(CASE WHEN l.id IS NULL THEN NULL ELSE coalesce(c.q, 0) END AS BIGINT) AS counted_parts
    FROM set_catalog s LEFT JOIN lat l ON l.set_num = s.set_num LEFT JOIN cnt c ON c.inventory_id = l.id
)
SELECT set_num, inventory_id, declared_parts, counted_parts,
       counted_parts - declared_parts AS difference, (counted_parts - declared_parts) = 0 AS matches
FROM r
"""

THEME_SET_SUMMARY_SQL = """
SELECT s.theme_id, s.year, t.name AS theme_name, count(*) AS n_sets,
       CAST(coalesce(sum(s.num_parts), 0) AS BIGINT) AS declared_parts
FROM set_catalog s LEFT JOIN themes t ON t.id = s.theme_id
GROUP BY s.theme_id, s.year, t.name
"""

COLOR_TREND_BY_YEAR_SQL = """
WITH l AS (
    SELECT s.year, ip.color_id, i.set_num, ip.quantity
    FROM inventory_parts ip JOIN inventories i ON i.id = ip.inventory_id
    JOIN set_catalog s ON s.set_num = i.set_num
    WHERE s.year IS NOT NULL AND ip.is_spare = false AND ip.quantity IS NOT NULL
), g AS (
    SELECT year, color_id, count(DISTINCT set_num) AS n_sets, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM l GROUP BY 1, 2
)
SELECT year, color_id, n_sets, quantity,
       CASE WHEN sum(quantity) OVER (PARTITION BY year) <> 0
            THEN quantity / sum(quantity) OVER (PARTITION BY year) END AS share
FROM g
"""

TOP_PARTS_PER_CATEGORY_SQL = """
WITH t AS (
    SELECT p.part_cat_id, p.part_num, CAST(sum(ip.quantity) AS BIGINT) AS total
    FROM parts p JOIN inventory_parts ip ON ip.part_num = p.part_num
    GROUP BY 1, 2 HAVING sum(ip.quantity) > 0
)
SELECT part_cat_id, part_num, total,
       CAST(rank() OVER (PARTITION BY part_cat_id ORDER BY total DESC) AS INTEGER) AS part_rank
FROM t QUALIFY part_rank <= 5
"""

SET_COLOR_PALETTE_SQL = f"""
WITH lat AS ({_LATEST_OF_CATALOG_SETS}),
pc AS (SELECT inventory_id, color_id, sum(quantity) AS q FROM inventory_parts
       WHERE is_spare = false AND quantity IS NOT NULL GROUP BY 1, 2),
agg AS (SELECT inventory_id, count(*) AS n_colors, sum(q) AS tot FROM pc GROUP BY 1),
dom AS (SELECT inventory_id, color_id, q FROM (
            SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY q DESC, color_id ASC) AS rn FROM pc
        ) WHERE rn = 1)
SELECT l.set_num, l.id AS inventory_id, coalesce(a.n_colors, 0) AS n_colors,
       d.color_id AS dominant_color_id, CASE WHEN a.tot <> 0 THEN d.q / a.tot END AS dominant_share
FROM lat l LEFT JOIN agg a ON a.inventory_id = l.id LEFT JOIN dom d ON d.inventory_id = l.id
"""

COLOR_USAGE_SUMMARY_SQL = """
SELECT c.id AS color_id, c.name AS color_name, count(ip.color_id) AS n_lines,
       count(DISTINCT ip.part_num) AS n_parts, count(DISTINCT ip.inventory_id) AS n_inventories,
       CAST(coalesce(sum(ip.quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(ip.quantity) FILTER (WHERE ip.is_spare), 0) AS BIGINT) AS spare_quantity
FROM colors c LEFT JOIN inventory_parts ip ON ip.color_id = c.id
GROUP BY c.id, c.name
"""

CATEGORY_PART_SUMMARY_SQL = """
WITH used AS (
    SELECT p.part_cat_id, count(DISTINCT p.part_num) AS n_used,
           CAST(coalesce(sum(ip.quantity), 0) AS BIGINT) AS tq, count(DISTINCT ip.color_id) AS nc
    FROM parts p JOIN inventory_parts ip ON ip.part_num = p.part_num GROUP BY 1
), np AS (SELECT part_cat_id, count(*) AS n FROM parts GROUP BY 1)
SELECT pc.id AS category_id, pc.name AS category_name, coalesce(np.n, 0) AS n_parts,
       coalesce(u.n_used, 0) AS n_used_parts, coalesce(u.tq, 0) AS total_quantity, coalesce(u.nc, 0) AS n_colors
FROM part_categories pc LEFT JOIN np ON np.part_cat_id = pc.id LEFT JOIN used u ON u.part_cat_id = pc.id
"""

ELEMENT_INVENTORY_COLOR_GAPS_SQL = """
SELECT ip.part_num, ip.color_id, count(*) AS n_lines,
       CAST(coalesce(sum(ip.quantity), 0) AS BIGINT) AS total_quantity
FROM inventory_parts ip
WHERE ip.part_num IN (SELECT part_num FROM parts)
  AND NOT EXISTS (SELECT 1 FROM elements e WHERE e.part_num = ip.part_num AND e.color_id = ip.color_id)
GROUP BY 1, 2
"""

MINIFIG_INVENTORY_SUMMARY_SQL = """
WITH cnt AS (SELECT inventory_id, sum(quantity) AS q FROM inventory_parts
             WHERE is_spare = false AND quantity IS NOT NULL GROUP BY 1),
f AS (SELECT i.set_num AS fig_num, count(*) AS n_inv, sum(c.q) AS q
      FROM inventories i LEFT JOIN cnt c ON c.inventory_id = i.id GROUP BY 1)
SELECT m.fig_num, coalesce(f.n_inv, 0) AS n_inventories, CAST(coalesce(f.q, 0) AS BIGINT) AS counted_parts,
       m.num_parts AS declared_parts, CAST(coalesce(f.q, 0) AS BIGINT) - m.num_parts AS difference
FROM minifigs m LEFT JOIN f ON f.fig_num = m.fig_num
"""

INVENTORY_VERSION_DIFF_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY set_num ORDER BY version ASC NULLS FIRST, id ASC) AS rf,
              row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id DESC) AS rl,
              count(*) OVER (PARTITION BY set_num) AS n
    FROM inventories
), e AS (
    SELECT a.set_num, a.id AS fid, b.id AS lid FROM r a JOIN r b ON a.set_num = b.set_num AND a.rf = 1 AND b.rl = 1
    WHERE a.n >= 2
), q AS (
    SELECT inventory_id, part_num, color_id, coalesce(sum(quantity), 0) AS q FROM inventory_parts GROUP BY 1, 2, 3
), fq AS (SELECT e.set_num, q.part_num, q.color_id, q.q FROM e JOIN q ON q.inventory_id = e.fid),
lq AS (SELECT e.set_num, q.part_num, q.color_id, q.q FROM e JOIN q ON q.inventory_id = e.lid),
j AS (
    SELECT coalesce(fq.set_num, lq.set_num) AS set_num, coalesce(fq.part_num, lq.part_num) AS part_num,
           coalesce(fq.color_id, lq.color_id) AS color_id, coalesce(fq.q, 0) AS f, coalesce(lq.q, 0) AS l
    FROM fq FULL OUTER JOIN lq ON fq.set_num = lq.set_num AND fq.part_num IS NOT DISTINCT FROM lq.part_num
        AND fq.color_id IS NOT DISTINCT FROM lq.color_id
)
SELECT j.set_num, j.part_num, j.color_id, e.fid AS first_inventory_id, e.lid AS latest_inventory_id,
       CAST(f AS BIGINT) AS first_quantity, CAST(l AS BIGINT) AS latest_quantity, CAST(l - f AS BIGINT) AS quantity_change
FROM j JOIN e ON e.set_num = j.set_num WHERE f <> l
"""

INVENTORIES_PER_SET_SQL = """
SELECT set_num, count(*) AS count_in_inventories FROM inventories GROUP BY 1 ORDER BY 2 DESC, 1
"""

SETS_PER_INVENTORY_SQL = """
SELECT inventory_id, count(*) AS usage_count FROM inventory_sets GROUP BY 1 ORDER BY 2 DESC, 1
"""

RGB_CODE_CHECK_SQL = """
SELECT id, rgb,
       CASE WHEN rgb IS NULL THEN 'missing'
            WHEN regexp_full_match(upper(rgb), '[0-9A-F]{6}') THEN 'lower_case' ELSE 'invalid' END AS issue,
       CASE WHEN rgb IS NOT NULL AND regexp_full_match(upper(rgb), '[0-9A-F]{6}') THEN upper(rgb) END AS normalized
FROM colors WHERE rgb IS NULL OR NOT regexp_full_match(rgb, '[0-9A-F]{6}')
"""

THEME_NAME_REPEATS_SQL = r"""
SELECT lower(regexp_replace(name, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g')) AS name_key,
       count(*) AS n_themes, list_sort(list(id)) AS theme_ids
FROM themes WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

QUANTITY_OUTLIER_LINES_SQL = """
WITH o AS (
    SELECT part_num, quantity, row_number() OVER (PARTITION BY part_num ORDER BY quantity) AS rn,
           count(*) OVER (PARTITION BY part_num) AS n
    FROM inventory_parts WHERE quantity IS NOT NULL
), m AS (SELECT part_num, quantity AS med FROM o WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT ip.inventory_id, ip.part_num, ip.color_id, ip.quantity, ip.is_spare, ip.img_url,
       CAST(m.med AS INTEGER) AS part_median
FROM inventory_parts ip JOIN m ON m.part_num = ip.part_num
WHERE ip.quantity > 20 * m.med AND ip.quantity > 50
"""

APPROX_HEAVY_HITTER_PARTS_SQL = """
SELECT part_num, count(*) AS approx_lines FROM inventory_parts GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM inventory_parts)
"""

APPROX_QUANTITY_PERCENTILES_BY_CATEGORY_SQL = """
WITH o AS (
    SELECT p.part_cat_id, ip.quantity,
           row_number() OVER (PARTITION BY p.part_cat_id ORDER BY ip.quantity) AS rn,
           count(*) OVER (PARTITION BY p.part_cat_id) AS n
    FROM inventory_parts ip JOIN parts p ON p.part_num = ip.part_num WHERE ip.quantity IS NOT NULL
)
SELECT part_cat_id, n,
       CAST(max(quantity) FILTER (WHERE rn = greatest(ceil(0.5 * n), 1)) AS INTEGER) AS p50,
       CAST(max(quantity) FILTER (WHERE rn = greatest(ceil(0.9 * n), 1)) AS INTEGER) AS p90,
       CAST(max(quantity) FILTER (WHERE rn = greatest(ceil(0.99 * n), 1)) AS INTEGER) AS p99
FROM o GROUP BY part_cat_id, n
"""

COLOR_YEAR_RANGE_CHECK_SQL = """
WITH seen AS (
    SELECT l.color_id, min(s.year) AS first_seen, max(s.year) AS last_seen
    FROM (SELECT DISTINCT inventory_id, color_id FROM inventory_parts) l
    JOIN inventories i ON i.id = l.inventory_id JOIN set_catalog s ON s.set_num = i.set_num
    WHERE s.year IS NOT NULL GROUP BY l.color_id
)
SELECT c.id AS color_id, c.name, c.y1 AS declared_first, c.y2 AS declared_last, first_seen, last_seen,
       CASE WHEN first_seen IS NULL THEN 'unused'
            WHEN c.y1 IS NULL OR c.y2 IS NULL THEN 'undeclared'
            WHEN first_seen >= c.y1 AND last_seen <= c.y2 THEN 'ok' ELSE 'outside' END AS status
FROM colors c LEFT JOIN seen ON seen.color_id = c.id
"""
