"""Every version of the mart's colors and categories, with the years in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.sources.named import publish

VERSIONS = "dimension string, id bigint, name string, valid_from int, valid_to int"


def with_extract(versions: DataFrame, extract: DataFrame, year: int) -> DataFrame:
    """``versions`` after an extract ``(dimension, id, name)`` of ``year``.

    A version that the extract lacks, or names otherwise, ends in that year;
    what the extract adds or renames starts in it.  Versions that ended before
    stay as they are.
    """
    last = versions.where("valid_to IS NULL").withColumn("old", F.struct("name", "valid_from")).select("dimension", "id", "old")
    new = extract.select("dimension", "id", F.struct("name").alias("new"))
    same = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old.name").eqNullSafe(F.col("new.name"))
    version = lambda name, start, end: F.struct(name.alias("name"), start.alias("valid_from"), end.cast("int").alias("valid_to"))
    ended = F.when(F.col("old").isNotNull(), version(F.col("old.name"), F.col("old.valid_from"), F.when(~same, F.lit(year))))
    started = F.when(F.col("new").isNotNull() & ~same, version(F.col("new.name"), F.lit(year), F.lit(None)))
    both = last.join(new, ["dimension", "id"], "full").select("dimension", "id", F.inline(F.array_compact(F.array(ended, started))))
    return versions.where("valid_to IS NOT NULL").unionByName(both)


def store_extracts(extracts: dict[int, DataFrame], database: str) -> DataFrame:
    """Apply extracts by ascending year to the stored ``database.dimension_versions``, which begins empty if there is none."""
    spark = next(iter(extracts.values())).sparkSession
    name = f"`{database}`.dimension_versions"
    for year in sorted(extracts):
        versions = spark.table(name) if spark.catalog.tableExists(name) else spark.createDataFrame([], VERSIONS)
        publish({"dimension_versions": with_extract(versions, extracts[year], year)}, database)
    return spark.table(name)


def usage_by_version(versions: DataFrame, inventory_parts: DataFrame, parts: DataFrame, inventories: DataFrame,
                     set_catalog: DataFrame) -> DataFrame:
    """``versions`` with ``n_lines``: inventory lines of the color or category whose set was released while the version was valid.

    Lines are counted per color, category and year before they meet the versions.
    """
    years = inventories.join(set_catalog.where("year IS NOT NULL").select("set_num", "year"), "set_num").select(
        F.col("id").alias("inventory_id"), "year")
    lines = inventory_parts.groupBy("inventory_id", "part_num", "color_id").agg(F.count("*").alias("n")).join(years, "inventory_id")
    per_part = lines.groupBy("part_num", "color_id", "year").agg(F.sum("n").alias("n")).join(
        parts.select("part_num", "part_cat_id"), "part_num", "left")
    sides = F.inline(F.array(F.struct(F.lit("color").alias("dimension"), F.col("color_id").alias("id")),
                             F.struct(F.lit("category").alias("dimension"), F.col("part_cat_id").alias("id"))))
    used = per_part.select("year", "n", sides).groupBy("dimension", "id", "year").agg(F.sum("n").alias("n"))
    v, u = versions.alias("v"), used.alias("u")
    valid = (F.col("u.year") >= F.col("v.valid_from")) & (F.col("v.valid_to").isNull() | (F.col("u.year") < F.col("v.valid_to")))
    own = (F.col("u.dimension") == F.col("v.dimension")) & (F.col("u.id") == F.col("v.id"))
    return v.join(u, own & valid, "left").groupBy(*(F.col(f"v.{c}") for c in versions.columns)).agg(
        F.coalesce(F.sum("u.n"), F.lit(0)).alias("n_lines"))
