"""Dense row numbering without a global window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned and sorted within partitions; each
row gets its position inside its partition from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33 bits), the partition sizes are counted, and a running sum
over those few counts gives each partition's offset.  The range bounds are
sampled, so the partitioned rows are checkpointed before counting to keep
one consistent assignment even if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studgrid.session import shared_root

_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order: list[Column],
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``."""
    spark = df.sparkSession
    shared_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), 33)
    sizes = tagged.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    # One row per partition: the running sum runs in a single task on purpose.
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    numbered = tagged.join(F.broadcast(offsets), pid == F.col("_pid"))
    new_id = F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    return numbered.withColumn(id_col, new_id).drop("_mid", "_pid", "_off")
