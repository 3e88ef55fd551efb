"""Lineage cuts and joins that keep aggregations first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return it.

    Used between iterations of fixed-point loops so that plans do not grow
    with the iteration count and lost executors do not force recomputation
    from the start.
    """
    from studgrid.session import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def without_matches(left: DataFrame, right: DataFrame, cols: list[str], right_distinct: bool = False) -> DataFrame:
    """Rows of ``left`` whose ``cols`` match no row of ``right`` (null keys never match).

    Written as a left outer join against the distinct right keys followed by
    a null test, rather than a left anti join: the optimizer may push an anti
    join below an aggregation of ``left``, which would join raw, skewed rows
    instead of the already aggregated ones.  This form keeps the aggregate
    first, and the join reuses its hash partitioning.  ``right_distinct``
    skips the deduplication of right keys already known to be distinct.
    """
    marker = "_matched"
    keys = right.select(*cols).where(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))
    if not right_distinct:
        keys = keys.distinct()
    return (
        left.join(keys.withColumn(marker, F.lit(True)), cols, "left")
        .where(F.col(marker).isNull())
        .drop(marker)
        .select(*left.columns)
    )
