"""Result tables of streams, kept as the rows that each micro-batch changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.sources.store import TableStore


def add_updates(store: TableStore, name: str, batch: DataFrame, batch_id: int) -> None:
    """Store the changed rows of a micro-batch; a repeated batch changes nothing."""
    store.write(batch.withColumn("_batch", F.lit(batch_id).cast("long")), name, "append")


def current_rows(store: TableStore, name: str, keys: list[str], schema: str) -> DataFrame:
    """Every key's row of the last micro-batch that changed it."""
    updates = store.read(name, f"{schema}, _batch bigint")
    columns = [c for c in updates.columns if c != "_batch"]
    last = F.max_by(F.struct(*columns), "_batch").alias("_last")
    return updates.groupBy(*(F.col(k).alias(f"_key_{k}") for k in keys)).agg(last).select("_last.*")
