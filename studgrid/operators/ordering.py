"""The previous row of each row within a group, without sorting a whole group in one task.

Rows are ordered by an event time and a tiebreak.  A window over a group key
alone would put a hot group (say a report run every day for years) into a
single task.  Instead each group is cut into time buckets; rows find their
predecessor inside their bucket, and the first row of a bucket takes the
last row of the nearest earlier bucket, found over per-bucket summaries
(a handful of rows per group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    group: str,
    time_col: str,
    tiebreak: str,
    value: str,
    prev_col: str = "previous_value",
    bucket: Column | None = None,
    carry: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_col``: ``value`` of the row just before, within ``group``.

    ``carry`` optionally gives, per group, the row that precedes all rows of
    ``df`` (columns ``group`` and ``_carry_value``); otherwise the first row
    of each group has a null predecessor.
    """
    b = bucket if bucket is not None else F.date_trunc("month", F.col(time_col).cast("timestamp"))
    rows = df.withColumn("_bucket", b)
    order = [F.col(time_col), F.col(tiebreak)]
    inner = Window.partitionBy(group, "_bucket").orderBy(*order)
    rows = rows.withColumn("_prev_in", F.lag(value).over(inner)).withColumn("_pos", F.row_number().over(inner))
    summary = rows.groupBy(group, "_bucket").agg(F.max(F.struct(*order, F.col(value).alias("_v"))).alias("_last"))
    across = Window.partitionBy(group).orderBy("_bucket")
    summary = summary.withColumn("_prev_bucket_value", F.lag(F.col("_last._v")).over(across)).withColumn(
        "_first_bucket", F.row_number().over(across) == 1
    )
    rows = rows.join(summary.select(group, "_bucket", "_prev_bucket_value", "_first_bucket"), [group, "_bucket"])
    if carry is not None:
        rows = rows.join(carry.select(group, "_carry_value"), group, "left")
        from_before = F.when(F.col("_first_bucket"), F.col("_carry_value")).otherwise(F.col("_prev_bucket_value"))
    else:
        from_before = F.col("_prev_bucket_value")
    prev = F.when(F.col("_pos") == 1, from_before).otherwise(F.col("_prev_in"))
    return rows.withColumn(prev_col, prev).drop("_bucket", "_prev_in", "_pos", "_prev_bucket_value", "_first_bucket", "_carry_value")
