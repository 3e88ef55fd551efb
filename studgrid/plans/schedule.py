"""Days on which a daily report did not run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studgrid.functions.text import report_key


def report_schedule_gaps(log: DataFrame) -> DataFrame:
    """``(report_key, first_missed_day, last_missed_day, n_days)``: every stretch without a run between two runs.

    Names count alike if they differ only in case or trailing spaces; rows
    without a name or date are not runs.  A report's days are searched month by
    month, and then only each month's first and last day are compared, so no
    task gets a report's whole history.
    """
    days = (
        log.where("report_name IS NOT NULL AND report_date IS NOT NULL")
        .select(report_key("report_name").alias("report_key"), F.to_date("report_date").alias("day")).distinct()
        .withColumn("month", F.trunc("day", "month"))
    )
    within = Window.partitionBy("report_key", "month").orderBy("day")
    inner = days.select("report_key", "day", F.lag("day").over(within).alias("before"))
    months = days.groupBy("report_key", "month").agg(F.min("day").alias("day"), F.max("day").alias("last"))
    outer = months.select("report_key", "day", F.lag("last").over(Window.partitionBy("report_key").orderBy("month")).alias("before"))
    return inner.unionByName(outer).where(F.date_diff("day", "before") > 1).select(
        "report_key", F.date_add("before", 1).alias("first_missed_day"), F.date_sub("day", 1).alias("last_missed_day"),
        (F.date_diff("day", "before") - 1).alias("n_days"))


# Reference SQL (DuckDB dialect).
REPORT_SCHEDULE_GAPS_SQL = """
SELECT report_key, before + 1 AS first_missed_day, day - 1 AS last_missed_day, CAST(day - before - 1 AS INTEGER) AS n_days
FROM (SELECT report_key, day, lag(day) OVER (PARTITION BY report_key ORDER BY day) AS before
      FROM (SELECT DISTINCT lower(rtrim(report_name, ' ')) AS report_key, CAST(report_date AS DATE) AS day
            FROM report_log WHERE report_name IS NOT NULL AND report_date IS NOT NULL))
WHERE day - before > 1
"""
