"""The category/color report, its log and the reports built on the log.

The daily report counts the distinct parts of a named category that appear
in any inventory line of a named color.  Names are resolved to ids first
(two tiny lookups), so the scan of the line table receives a literal color
filter that reaches the Parquet reader, and only one column of it is read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studgrid.functions import name_equals, report_key
from studgrid.model import SPECS
from studgrid.operators.sizing import cut_lineage
from studgrid.sources.store import TableStore


class AmbiguousNameError(ValueError):
    """A name matched more than one row of its dimension."""


def resolve_dimension_name(dim: DataFrame, name: str, id_col: str = "id", name_col: str = "name"):
    """The single id whose name matches ``name`` (case and trailing spaces ignored).

    Returns ``None`` when no row matches and raises :class:`AmbiguousNameError`
    when several do; it never picks one of several.  At most two rows reach
    the driver.
    """
    rows = dim.where(name_equals(name_col, name)).select(id_col).limit(2).collect()
    if len(rows) > 1:
        raise AmbiguousNameError(f"name {name!r} matches several rows")
    return rows[0][0] if rows else None


def resolve_dimension_name_df(spark: SparkSession, dim: DataFrame, name: str) -> DataFrame:
    """:func:`resolve_dimension_name` as a one-row DataFrame ``(id)``."""
    found = resolve_dimension_name(dim, name)
    return spark.createDataFrame([(found,)], "id bigint")


def distinct_parts_in(
    parts: DataFrame, inventory_parts: DataFrame, category_id: int, color_id: int
) -> DataFrame:
    """Distinct part numbers of one category seen in lines of one color."""
    lines = (
        inventory_parts.where(F.col("color_id") == F.lit(color_id))
        .select("part_num")
        .distinct()
    )
    in_category = parts.where(F.col("part_cat_id") == F.lit(category_id)).select("part_num")
    return lines.join(in_category, "part_num", "left_semi")


def category_color_report(
    spark: SparkSession,
    part_categories: DataFrame,
    colors: DataFrame,
    parts: DataFrame,
    inventory_parts: DataFrame,
    category_name: str,
    color_name: str,
) -> DataFrame:
    """One row ``(part_count int)``; 0 when a name matches nothing."""
    cat_id = resolve_dimension_name(part_categories, category_name)
    color_id = resolve_dimension_name(colors, color_name)
    if cat_id is None or color_id is None:
        return spark.createDataFrame([(0,)], "part_count int")
    found = distinct_parts_in(parts, inventory_parts, cat_id, color_id)
    return found.agg(F.count("*").cast("int").alias("part_count"))


def _category_color_pairs(parts, inventory_parts, part_categories, colors) -> DataFrame:
    """Distinct (category, color, part) triples of lines with known ids."""
    pairs = inventory_parts.select("part_num", "color_id").distinct()
    known_parts = parts.select("part_num", F.col("part_cat_id").alias("category_id"))
    cats = part_categories.select(F.col("id").alias("category_id"))
    cols = colors.select(F.col("id").alias("color_id"))
    return (
        pairs.join(known_parts, "part_num")
        .join(cats, "category_id", "left_semi")
        .join(cols, "color_id", "left_semi")
    )


def category_color_report_matrix(
    part_categories: DataFrame, colors: DataFrame, parts: DataFrame, inventory_parts: DataFrame
) -> DataFrame:
    """The report for every (category, color) pair with at least one part.

    Lines are reduced to distinct (part, color) pairs before any join, so a
    hot part or color costs one row per partition, not one per line.
    """
    counts = (
        _category_color_pairs(parts, inventory_parts, part_categories, colors)
        .groupBy("category_id", "color_id")
        .agg(F.count("*").alias("part_count"))
    )
    cat_names = part_categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )
    color_names = colors.select(F.col("id").alias("color_id"), F.col("name").alias("color_name"))
    return counts.join(cat_names, "category_id").join(color_names, "color_id").select(
        "category_id", "category_name", "color_id", "color_name", "part_count"
    )


def approx_category_color_report(
    part_categories: DataFrame,
    colors: DataFrame,
    parts: DataFrame,
    inventory_parts: DataFrame,
) -> DataFrame:
    """Distinct parts per (category, color).

    Lines are first collapsed by (part, color) with partial aggregation, so
    the join to the parts table sees one row per pair however hot a part
    is.  The pairs are distinct by then, so counting them is exact.
    """
    known_parts = parts.select("part_num", F.col("part_cat_id").alias("category_id"))
    cats = part_categories.select(F.col("id").alias("category_id"))
    cols = colors.select(F.col("id").alias("color_id"))
    lines = inventory_parts.join(cols, "color_id", "left_semi").groupBy("part_num", "color_id").agg(F.count("*").alias("_n"))
    return (
        lines.join(known_parts, "part_num")
        .join(cats, "category_id", "left_semi")
        .groupBy("category_id", "color_id")
        .agg(F.count("*").cast("double").alias("approx_part_count"))
    )


LOG_SCHEMA = SPECS["report_log"].schema()


def daily_report_run(
    spark: SparkSession,
    part_categories: DataFrame,
    colors: DataFrame,
    parts: DataFrame,
    inventory_parts: DataFrame,
    log_store: TableStore,
    category_name: str,
    color_name: str,
    report_name: str | None = None,
    at: _dt.datetime | None = None,
    existing_log: DataFrame | None = None,
) -> DataFrame:
    """One scheduled run: compute the count, append a log row, return it.

    The log table is created when absent (from ``existing_log`` when given,
    else empty); existing rows are never changed.  An ambiguous name raises
    before anything is appended.  Log ids continue from the largest stored
    id, which assumes a single writer per log.
    """
    count_df = category_color_report(
        spark, part_categories, colors, parts, inventory_parts, category_name, color_name
    )
    part_count = int(count_df.first()["part_count"])
    if not log_store.exists("report_log"):
        seed = existing_log if existing_log is not None else spark.createDataFrame([], LOG_SCHEMA)
        log_store.write(seed.select(*LOG_SCHEMA.fieldNames()), "report_log", "create")
    log = log_store.read("report_log", LOG_SCHEMA)
    top = log.agg(F.max("log_id")).first()[0]
    log_id = 1 if top is None else int(top) + 1
    name = report_name if report_name is not None else f"{category_name} {color_name} Count"
    stamp = at if at is not None else _dt.datetime.now()
    row = spark.createDataFrame([(log_id, name, stamp, part_count)], LOG_SCHEMA)
    log_store.write(row, "report_log", "append")
    message = f"Number of {category_name} in {color_name}: {part_count}"
    return row.withColumn("message", F.lit(message))


def report_history(log: DataFrame, report_name: str | None = None) -> DataFrame:
    """The log, or one report's runs, newest first (null dates last)."""
    rows = log if report_name is None else log.where(name_equals("report_name", report_name))
    return rows.orderBy(F.col("report_date").desc_nulls_last(), F.col("log_id").desc())


def _runs(log: DataFrame) -> DataFrame:
    """One row per logged run with a name and a date, keyed by report."""
    return (
        log.where(F.col("report_name").isNotNull() & F.col("report_date").isNotNull())
        .dropDuplicates(["log_id"])
        .select(
            report_key("report_name").alias("report_key"),
            "log_id",
            "report_date",
            "result_value",
        )
    )


def report_latest_per_name(log: DataFrame) -> DataFrame:
    """Each report's last run, the value of the run before it, and its run count.

    Two partial aggregations replace a window over each report's history,
    so a report holding a large share of the log is never sorted in one task;
    the deduplicated runs are materialised once and read by both.
    """
    runs = cut_lineage(_runs(log))
    order = F.struct("report_date", "log_id", "result_value")
    last = runs.groupBy("report_key").agg(
        F.max(order).alias("last"), F.count("*").alias("n_runs")
    )
    cut = last.select("report_key", F.col("last.report_date").alias("ld"), F.col("last.log_id").alias("ll"))
    before = (
        runs.join(cut, "report_key")
        .where(
            (F.col("report_date") < F.col("ld"))
            | ((F.col("report_date") == F.col("ld")) & (F.col("log_id") < F.col("ll")))
        )
        .groupBy("report_key")
        .agg(F.max(order).alias("prev"))
    )
    return last.join(before, "report_key", "left").select(
        "report_key",
        F.col("last.log_id").alias("last_log_id"),
        F.col("last.report_date").alias("last_report_date"),
        F.col("last.result_value").alias("last_value"),
        F.col("prev.result_value").alias("previous_value"),
        "n_runs",
    )


# Header names of the exported log, in column order.
EXPORT_HEADER = ["LogID", "ReportName", "ReportDate", "ResultValue"]
_EXPORT_TS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _EXPORT_TS,
    "nullValue": "",
    "emptyValue": '""',
}


def export_report_log(log: DataFrame, path: str) -> None:
    """Write the log as tab-separated text with a header line and full timestamps."""
    out = log.select(
        *[F.col(c).alias(h) for c, h in zip(LOG_SCHEMA.fieldNames(), EXPORT_HEADER)]
    )
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_report_log_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`export_report_log` with the log's types."""
    schema = T.StructType(
        [
            T.StructField(h, f.dataType, True)
            for h, f in zip(EXPORT_HEADER, LOG_SCHEMA.fields)
        ]
    )
    # An unquoted empty field is null and a quoted one ("") the empty string:
    # the null marker is a text that never occurs, so only the former maps to it.
    read_opts = {**_CSV_OPTIONS, "nullValue": "\u0001\u0002null", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
    df = spark.read.schema(schema).options(**read_opts).csv(path)
    return df.select(*[F.col(h).alias(c) for h, c in zip(EXPORT_HEADER, LOG_SCHEMA.fieldNames())])


def report_value_forecast(log: DataFrame) -> DataFrame:
    """A next-run forecast per report from its history of runs.

    For each report key: the number of runs, the last value, the mean, the
    expected next run time (last run plus the mean gap between runs) and a
    least-squares linear trend of value over run time evaluated there.  Only
    partial aggregates are used, so a report with a huge history is never
    gathered into one task.
    """
    runs = _runs(log).where(F.col("result_value").isNotNull())
    t = F.unix_micros(F.col("report_date").cast("timestamp")).cast("double") / 1e6
    agg = runs.withColumn("t", t).groupBy("report_key").agg(
        F.count("*").alias("n_runs"),
        F.max(F.struct("report_date", "log_id", "result_value", "t")).alias("last"),
        F.avg("result_value").alias("mean_value"),
        F.min("t").alias("t0"),
        F.expr("regr_slope(result_value, t)").alias("slope"),
        F.expr("regr_intercept(result_value, t)").alias("intercept"),
    )
    gap = F.when(
        F.col("n_runs") > 1, (F.col("last.t") - F.col("t0")) / (F.col("n_runs") - 1)
    ).otherwise(F.lit(0.0))
    next_t = F.col("last.t") + gap
    trend = F.col("intercept") + F.col("slope") * next_t
    return agg.select(
        "report_key",
        "n_runs",
        F.col("last.result_value").alias("last_value"),
        "mean_value",
        F.coalesce(trend, F.col("last.result_value").cast("double")).alias("forecast_value"),
        F.timestamp_micros((next_t * 1e6).cast("long")).cast("timestamp_ntz").alias("next_run_date"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the report jobs at their default
# parameters: category "Plate Pieces", color "Vivid Walnut".

CATEGORY_COLOR_REPORT_SQL = """
SELECT CAST(count(DISTINCT ip.part_num) AS INTEGER) AS part_count
FROM inventory_parts ip JOIN parts p ON ip.part_num = p.part_num
WHERE p.part_cat_id = (SELECT id FROM part_categories WHERE lower(rtrim(name)) = lower(rtrim('Plate Pieces')))
  AND ip.color_id = (SELECT id FROM colors WHERE lower(rtrim(name)) = lower(rtrim('Vivid Walnut')))
"""

CATEGORY_COLOR_REPORT_MATRIX_SQL = """
SELECT p.part_cat_id AS category_id, pc.name AS category_name, ip.color_id, c.name AS color_name,
       count(DISTINCT ip.part_num) AS part_count
FROM inventory_parts ip JOIN parts p ON ip.part_num = p.part_num
JOIN part_categories pc ON pc.id = p.part_cat_id JOIN colors c ON c.id = ip.color_id
GROUP BY p.part_cat_id, pc.name, ip.color_id, c.name
"""

RESOLVE_COLOR_NAME_SQL = """
SELECT (SELECT id FROM colors WHERE lower(rtrim(name)) = lower(rtrim('Vivid Walnut'))) AS id
"""

REPORT_HISTORY_SQL = """
SELECT log_id, report_name, report_date, result_value FROM report_log
ORDER BY report_date DESC NULLS LAST, log_id DESC
"""

REPORT_LATEST_PER_NAME_SQL = """
WITH runs AS (
    SELECT DISTINCT lower(rtrim(report_name)) AS report_key, log_id, report_date, result_value
    FROM report_log WHERE report_name IS NOT NULL AND report_date IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY report_key ORDER BY report_date DESC, log_id DESC) AS rn,
           count(*) OVER (PARTITION BY report_key) AS n
    FROM runs
)
SELECT a.report_key, a.log_id AS last_log_id, a.report_date AS last_report_date, a.result_value AS last_value,
       b.result_value AS previous_value, a.n AS n_runs
FROM r a LEFT JOIN r b ON a.report_key = b.report_key AND b.rn = 2
WHERE a.rn = 1
"""

REPORT_LOG_EXPORT_SQL = "SELECT log_id, report_name, report_date, result_value FROM report_log"
