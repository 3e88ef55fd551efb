"""Keeping the parts fact up to date from the source rows that changed.

Next to the fact lie the source rows it was built from, reduced to the columns
that matter and counted, and the last id given.  A refresh compares the new
extracts with them.  Sums and counts move by the difference; only parts whose
own row or element colors changed get their fact rows anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.operators.numbering import number_rows
from studgrid.operators.sizing import cut_lineage
from studgrid.plans.mart import fact_parts
from studgrid.sources.named import publish

# What the fact takes from each source table.
USED = {
    "parts": ["part_num", "name", "part_cat_id"],
    "elements": ["part_num", "color_id"],
    "inventory_parts": ["part_num", "quantity"],
    "part_relationships": ["parent_part_num"],
}


def _counted(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: tables[name].groupBy(*columns).agg(F.count("*").alias("n")) for name, columns in USED.items()}


def _stored_name(table: str) -> str:
    return f"fact_parts_from_{table}"


def store_fact(tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Build the fact from whole tables, with what later refreshes need."""
    spark = tables["parts"].sparkSession
    counted = {name: cut_lineage(rows) for name, rows in _counted(tables).items()}
    # The counted lines hold the same sums in fewer rows than the lines.
    lines = counted["inventory_parts"].select("part_num", (F.col("quantity") * F.col("n")).alias("quantity"))
    publish({"fact_parts": fact_parts(*((tables | {"inventory_parts": lines})[name] for name in USED))}, database)
    fact = spark.table(f"`{database}`.fact_parts")
    last = fact.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("last_id"))
    publish({_stored_name(name): rows for name, rows in counted.items()} | {"fact_parts_last_id": last}, database)
    return fact


def changed_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Counted rows whose number differs, with the difference ``n``."""
    columns = [c for c in new.columns if c != "n"]
    return new.unionByName(old.withColumn("n", -F.col("n"))).groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")


def _measures(lines: DataFrame, edges: DataFrame, prefix: str) -> DataFrame:
    """Pieces and child edges per part, summed over counted rows."""
    pieces = lines.groupBy("part_num").agg(F.coalesce(F.sum(F.col("quantity") * F.col("n")), F.lit(0)).alias(f"{prefix}_parts"))
    children = edges.groupBy(F.col("parent_part_num").alias("part_num")).agg(F.sum("n").alias(f"{prefix}_children"))
    return pieces.join(children, "part_num", "full")


def refresh_fact(tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Bring the stored fact up to date with new extracts; the rows are those of a rebuild, apart from ids.

    A part and color keep their id as long as they stay; new ones get ids that
    were never used.  One refresh may run at a time.
    """
    spark = tables["parts"].sparkSession
    stored = lambda name: spark.table(f"`{database}`.{name}")
    new = {name: cut_lineage(rows) for name, rows in _counted(tables).items()}
    changes = {name: cut_lineage(changed_rows(rows, stored(_stored_name(name)))) for name, rows in new.items()}
    fact = stored("fact_parts")

    # Parts whose own row or element colors changed: their rows are made anew, ids looked up.
    touched = changes["parts"].select("part_num").union(changes["elements"].select("part_num")).distinct()
    known = fact.join(touched, "part_num", "left_semi")
    pairs = new["parts"].join(touched, "part_num", "left_semi").join(new["elements"].select("part_num", "color_id"), "part_num", "left")
    ids = known.select(F.col("part_num").alias("_part"), F.col("color_id").alias("_color"), "id")
    before = known.select("part_num", "nr_of_parts", "nr_of_children").distinct()
    anew = (
        pairs.join(ids, (F.col("part_num") == F.col("_part")) & F.col("color_id").eqNullSafe(F.col("_color")), "left")
        .join(before, "part_num", "left")
        .select("id", "part_num", F.col("name").alias("part_name"), "color_id", F.col("part_cat_id").alias("category_id"),
                "nr_of_parts", "nr_of_children")
    )
    rows = fact.join(touched, "part_num", "left_anti").select(*anew.columns).unionByName(anew)

    # Parts that the fact didn't hold need whole sums; all others move by the difference.
    first = anew.where("nr_of_parts IS NULL").select("part_num").distinct()
    whole = _measures(new["inventory_parts"].join(first, "part_num", "left_semi"),
                      new["part_relationships"].join(first.withColumnRenamed("part_num", "parent_part_num"), "parent_part_num", "left_semi"), "whole")
    moved = _measures(changes["inventory_parts"], changes["part_relationships"], "more")
    measure = lambda name: (F.coalesce(f"nr_of_{name}", f"whole_{name}", F.lit(0)) + F.when(
        F.col(f"nr_of_{name}").isNotNull(), F.coalesce(f"more_{name}", F.lit(0))).otherwise(0)).cast("int").alias(f"nr_of_{name}")
    result = cut_lineage(rows.join(moved, "part_num", "left").join(whole, "part_num", "left").select(
        "id", "part_num", "part_name", "color_id", "category_id", measure("parts"), measure("children")))

    last = stored("fact_parts_last_id").first().last_id
    added = result.where("id IS NULL")
    numbered = number_rows(added.drop("id"), [F.col("part_num"), F.col("color_id")], start=last + 1).withColumn("id", F.col("id").cast("int"))
    publish({
        "fact_parts": result.where("id IS NOT NULL").unionByName(numbered),
        "fact_parts_last_id": added.agg((F.count("*") + F.lit(last)).alias("last_id")),
        **{_stored_name(name): rows for name, rows in new.items()},
    }, database)
    return stored("fact_parts")
