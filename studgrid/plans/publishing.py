"""Publishing the source tables and the mart as databases that queries read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studgrid.plans import mart
from studgrid.sources.named import publish


def publish_named_tables(spark: SparkSession, tables: dict[str, DataFrame], source_db: str = "source", mart_db: str = "mart") -> DataFrame:
    """``(database_name, table_name, n_rows, column_names)`` of every table published.

    ``tables`` become readable as ``source_db.<table>`` as they are, repeated
    rows included.  The mart's dimensions and fact are built from those names
    and become ``mart_db.<table>``; the three move together, after all of them
    are written.  Rows are counted by reading each name.
    """
    publish(tables, source_db)
    source = lambda name: spark.table(f"`{source_db}`.`{name}`")
    star = {
        "dim_color": mart.dim_color(source("colors")),
        "dim_category": mart.dim_category(source("part_categories")),
        "fact_parts": mart.fact_parts(*map(source, ("parts", "elements", "inventory_parts", "part_relationships"))),
    }
    publish(star, mart_db)
    counts = None
    for database, names in ((source_db, tables), (mart_db, star)):
        for name in names:
            rows = spark.table(f"`{database}`.`{name}`")
            one = rows.agg(F.count("*").alias("n_rows")).select(
                F.lit(database).alias("database_name"), F.lit(name).alias("table_name"), "n_rows",
                F.array(*map(F.lit, rows.columns)).alias("column_names"))
            counts = one if counts is None else counts.unionByName(one)
    return counts


def _published_sql() -> str:
    source = {
        "colors": "id name rgb is_trans num_parts num_sets y1 y2", "part_categories": "id name", "themes": "id name parent_id",
        "parts": "part_num name part_cat_id part_material", "part_relationships": "rel_type child_part_num parent_part_num",
        "elements": "element_id part_num color_id design_id", "set_catalog": "set_num name year theme_id num_parts img_url",
        "minifigs": "fig_num name num_parts img_url", "inventories": "id version set_num",
        "inventory_sets": "inventory_id set_num quantity", "inventory_minifigs": "inventory_id fig_num quantity",
        "inventory_parts": "inventory_id part_num color_id quantity is_spare img_url",
    }
    star = {
        "dim_color": ("id name rgb is_trans", mart.DIM_COLOR_SQL), "dim_category": ("id name", mart.DIM_CATEGORY_SQL),
        "fact_parts": ("id part_num part_name color_id category_id nr_of_parts nr_of_children", mart.FACT_PARTS_SQL),
    }
    rows = [("source", t, c, t) for t, c in source.items()] + [("mart", t, c, f"({q})") for t, (c, q) in star.items()]
    return " UNION ALL ".join(
        f"SELECT '{d}' AS database_name, '{t}' AS table_name, count(*) AS n_rows, {c.split()} AS column_names FROM {q}" for d, t, c, q in rows)


# Reference SQL (DuckDB dialect): every table with its rows and columns.
PUBLISH_NAMED_TABLES_SQL = _published_sql()
