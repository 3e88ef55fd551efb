"""The star-schema mart: color and category dimensions and the parts fact.

The fact has one row per part and distinct element color.  Its two measures
are per part, not per color: every color row of a part repeats the part's
total inventory quantity and child-edge count, so summing the fact over
colors overcounts by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.operators.numbering import number_rows
from studgrid.sources.store import TableStore

INT_MAX = 2_147_483_647


def dim_color(colors: DataFrame) -> DataFrame:
    """Every color, used or not, copied unchanged and keyed by its source id."""
    return colors.select("id", "name", "rgb", "is_trans")


def dim_category(part_categories: DataFrame) -> DataFrame:
    """Every part category, copied unchanged and keyed by its source id."""
    return part_categories.select("id", "name")


def part_total_quantity(parts: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Sum of line quantities per part; null for parts without counted lines."""
    totals = inventory_parts.groupBy("part_num").agg(F.sum("quantity").alias("total_quantity"))
    return parts.select("part_num").join(totals, "part_num", "left")


def part_child_edge_count(parts: DataFrame, part_relationships: DataFrame) -> DataFrame:
    """Relationship rows per part as parent (every row and type counted); 0 if none."""
    edges = part_relationships.groupBy(F.col("parent_part_num").alias("part_num")).agg(
        F.count("*").alias("n_children")
    )
    return parts.select("part_num").join(edges, "part_num", "left").select(
        "part_num", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children")
    )


def parts_with_element_colors(parts: DataFrame, elements: DataFrame) -> DataFrame:
    """Parts left-joined to their elements (one row per element, or one null row)."""
    return parts.select("part_num", "name", "part_cat_id").join(
        elements.select("part_num", "element_id", "color_id"), "part_num", "left"
    )


def _checked_int(col: str, label: str):
    c = F.col(col)
    return F.when(c.isNull() | (F.abs(c) <= F.lit(INT_MAX)), c.cast("int")).otherwise(
        F.raise_error(F.lit(f"{label} exceeds 32 bits"))
    )


def fact_parts(
    parts: DataFrame,
    elements: DataFrame,
    inventory_parts: DataFrame,
    part_relationships: DataFrame,
) -> DataFrame:
    """One row per (part, distinct element color) with the part's two measures.

    Each child table is reduced to one row per part (or part and color)
    before it is joined, so hot parts add nothing to the join inputs; all
    joins use the part number, and rows are numbered by part number and
    color (nulls first) without a global window.
    """
    # Partitioned by part number once: the distinct and the join share it.
    colors = elements.select("part_num", "color_id").repartition("part_num").distinct()
    qty = inventory_parts.groupBy("part_num").agg(F.sum("quantity").alias("q"))
    kids = part_relationships.groupBy(F.col("parent_part_num").alias("part_num")).agg(
        F.count("*").alias("k")
    )
    rows = (
        parts.select(
            "part_num", F.col("name").alias("part_name"), F.col("part_cat_id").alias("category_id")
        )
        .join(colors, "part_num", "left")
        .join(qty, "part_num", "left")
        .join(kids, "part_num", "left")
        .withColumn("q", F.coalesce("q", F.lit(0)))
        .withColumn("k", F.coalesce("k", F.lit(0)))
        .select(
            "part_num",
            "part_name",
            "color_id",
            "category_id",
            _checked_int("q", "nr_of_parts").alias("nr_of_parts"),
            _checked_int("k", "nr_of_children").alias("nr_of_children"),
        )
    )
    numbered = number_rows(rows, [F.col("part_num").asc(), F.col("color_id").asc_nulls_first()])
    return numbered.select(
        _checked_int("id", "id").alias("id"),
        "part_num",
        "part_name",
        "color_id",
        "category_id",
        "nr_of_parts",
        "nr_of_children",
    )


def _key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is null or shared by several rows, as ``(key, n)`` groups."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1))
    )


def mart_violations(dim_c: DataFrame, dim_k: DataFrame, fact: DataFrame) -> dict[str, int]:
    """Rows of each mart table that break its key or link rules."""
    out = {}
    for name, dim in (("dim_color", dim_c), ("dim_category", dim_k)):
        out[name] = int(_key_violations(dim).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    color_ids = dim_c.select(F.col("id").alias("color_id")).distinct().withColumn("_c", F.lit(True))
    cat_ids = dim_k.select(F.col("id").alias("category_id")).distinct().withColumn("_k", F.lit(True))
    repeated = _key_violations(fact).where(F.col("id").isNotNull()).select("id", F.lit(True).alias("_r"))
    flagged = (
        fact.join(color_ids, "color_id", "left")
        .join(cat_ids, "category_id", "left")
        .join(repeated, "id", "left")
    )
    bad = (
        F.col("id").isNull()
        | F.col("_r").isNotNull()
        | (F.col("color_id").isNotNull() & F.col("_c").isNull())
        | (F.col("category_id").isNotNull() & F.col("_k").isNull())
    )
    out["fact_parts"] = int(flagged.agg(F.count_if(bad)).first()[0])
    return out


def build_mart(
    store: TableStore,
    colors: DataFrame,
    part_categories: DataFrame,
    parts: DataFrame,
    elements: DataFrame,
    inventory_parts: DataFrame,
    part_relationships: DataFrame,
    on_violation: str = "fail",
) -> DataFrame:
    """Stage the three mart tables, check them, and publish them together.

    Under ``fail`` the tables are published only when no rule is broken;
    otherwise nothing changes and the earlier mart stays current.  Under
    ``report`` they are published regardless.  Publishing replaces the
    earlier mart in one commit; it never appends.
    """
    if on_violation not in ("fail", "report"):
        raise ValueError("on_violation must be 'fail' or 'report'")
    spark = store.spark
    staged = [
        store.stage(dim_color(colors), "dim_color"),
        store.stage(dim_category(part_categories), "dim_category"),
        store.stage(fact_parts(parts, elements, inventory_parts, part_relationships), "fact_parts"),
    ]
    read = {s.table_name: spark.read.parquet(s.path) for s in staged}
    bad = mart_violations(read["dim_color"], read["dim_category"], read["fact_parts"])
    publish = on_violation == "report" or all(v == 0 for v in bad.values())
    if publish:
        store.commit(staged)
    rows = [(s.table_name, s.n_rows, bad[s.table_name], publish) for s in staged]
    return spark.createDataFrame(
        rows, "table_name string, n_rows bigint, n_violations bigint, published boolean"
    )


def mart_category_color_rollup(dim_c: DataFrame, dim_k: DataFrame, fact: DataFrame) -> DataFrame:
    """The fact rolled up by category and color, measures summed as stored."""
    groups = fact.groupBy("category_id", "color_id").agg(
        F.count("*").alias("n_fact_rows"),
        F.count_distinct("part_num").alias("n_parts"),
        F.sum("nr_of_parts").cast("bigint").alias("sum_nr_of_parts"),
        F.sum("nr_of_children").cast("bigint").alias("sum_nr_of_children"),
    )
    cats = dim_k.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    cols = dim_c.select(F.col("id").alias("color_id"), F.col("name").alias("color_name"))
    return groups.join(cats, "category_id", "left").join(cols, "color_id", "left").select(
        "category_id",
        "category_name",
        "color_id",
        "color_name",
        "n_fact_rows",
        "n_parts",
        "sum_nr_of_parts",
        "sum_nr_of_children",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the mart tables.

DIM_COLOR_SQL = "SELECT id, name, rgb, is_trans FROM colors"
DIM_CATEGORY_SQL = "SELECT id, name FROM part_categories"

_FACT_ROWS = """
    SELECT p.part_num, p.name AS part_name, c.color_id, p.part_cat_id AS category_id,
           CAST(coalesce(q.q, 0) AS INTEGER) AS nr_of_parts, CAST(coalesce(k.k, 0) AS INTEGER) AS nr_of_children
    FROM parts p
    LEFT JOIN (SELECT DISTINCT part_num, color_id FROM elements) c ON c.part_num = p.part_num
    LEFT JOIN (SELECT part_num, sum(quantity) AS q FROM inventory_parts GROUP BY 1) q ON q.part_num = p.part_num
    LEFT JOIN (SELECT parent_part_num AS part_num, count(*) AS k FROM part_relationships GROUP BY 1) k
           ON k.part_num = p.part_num
"""

FACT_PARTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY part_num, color_id NULLS FIRST) AS INTEGER) AS id,
       part_num, part_name, color_id, category_id, nr_of_parts, nr_of_children
FROM ({_FACT_ROWS})
"""

MART_CATEGORY_COLOR_ROLLUP_SQL = f"""
SELECT f.category_id, k.name AS category_name, f.color_id, c.name AS color_name,
       count(*) AS n_fact_rows, count(DISTINCT f.part_num) AS n_parts,
       CAST(sum(f.nr_of_parts) AS BIGINT) AS sum_nr_of_parts, CAST(sum(f.nr_of_children) AS BIGINT) AS sum_nr_of_children
FROM ({_FACT_ROWS}) f
LEFT JOIN part_categories k ON k.id = f.category_id LEFT JOIN colors c ON c.id = f.color_id
GROUP BY f.category_id, k.name, f.color_id, c.name
"""

PART_TOTAL_QUANTITY_SQL = """
SELECT p.part_num, CAST(sum(ip.quantity) AS BIGINT) AS total_quantity
FROM parts p LEFT JOIN inventory_parts ip ON ip.part_num = p.part_num GROUP BY p.part_num
"""

PART_CHILD_EDGE_COUNT_SQL = """
SELECT p.part_num, count(r.parent_part_num) AS n_children
FROM parts p LEFT JOIN part_relationships r ON r.parent_part_num = p.part_num GROUP BY p.part_num
"""

PARTS_WITH_ELEMENT_COLORS_SQL = """
SELECT p.part_num, p.name, p.part_cat_id, e.element_id, e.color_id
FROM parts p LEFT JOIN elements e ON e.part_num = p.part_num
"""

BUILD_MART_SQL = f"""
WITH f AS ({_FACT_ROWS}),
dc AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE c.id IS NULL OR (SELECT count(*) FROM colors d WHERE d.id = c.id) > 1) AS bad
       FROM colors c),
dk AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE k.id IS NULL OR (SELECT count(*) FROM part_categories d WHERE d.id = k.id) > 1) AS bad
       FROM part_categories k),
df AS (SELECT count(*) AS n,
              count(*) FILTER (WHERE (f.color_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM colors c WHERE c.id = f.color_id))
                                  OR (f.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM part_categories k WHERE k.id = f.category_id))) AS bad
       FROM f),
ok AS (SELECT (SELECT bad FROM dc) + (SELECT bad FROM dk) + (SELECT bad FROM df) = 0 AS published)
SELECT 'dim_color' AS table_name, n AS n_rows, bad AS n_violations, (SELECT published FROM ok) AS published FROM dc
UNION ALL SELECT 'dim_category', n, bad, (SELECT published FROM ok) FROM dk
UNION ALL SELECT 'fact_parts', n, bad, (SELECT published FROM ok) FROM df
"""
