"""Streaming jobs over inventory lines: running part totals and exactly-once ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studgrid.model import SPECS
from studgrid.sources.csv_ingest import csv_records, parse_records, read_lines
from studgrid.sources.store import TableStore
from studgrid.streaming.updates import add_updates, current_rows

LINE_SPEC = SPECS["inventory_parts"]


def read_lines_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """Parquet line files landing in ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(LINE_SPEC.schema()).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


TOTALS_SCHEMA = "part_num string, n_lines bigint, total_quantity bigint, spare_quantity bigint"


def part_quantity_stream_totals(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Running line counts and quantities per part; every arriving line counts.

    The aggregation state lives in the checkpoint; each micro-batch's
    updated parts are stored, and the last row of each part counts.
    """
    agg = stream.groupBy("part_num").agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum(F.when(F.col("is_spare") == F.lit(True), F.col("quantity"))), F.lit(0))
        .cast("bigint")
        .alias("spare_quantity"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_updates(store, "part_totals", batch, batch_id)

    q = agg.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    q.trigger(availableNow=True).start().awaitTermination()
    return current_rows(store, "part_totals", ["part_num"], TOTALS_SCHEMA)


BATCHES_SCHEMA = "batch_id bigint, n_valid bigint, n_invalid bigint"


def inventory_parts_stream_ingest(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                                  files_per_batch: int = 1000) -> DataFrame:
    """Append valid typed lines from CSV files landing in ``folder``; quarantine the rest.

    The stream's checkpoint records which files were taken; each
    micro-batch commits its valid rows, its quarantined rows and its batch
    id together, and a batch id already committed is skipped, so a file is
    taken exactly once however often the job stops and restarts.  Every file
    begins with a header, which is skipped.
    """
    lines = read_lines(spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder)

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = store.read("ingest_batches", BATCHES_SCHEMA)
        if not done.where(F.col("batch_id") == batch_id).isEmpty():
            return
        records = csv_records(batch).where(F.col("line_no") > 1)
        parsed = parse_records(records, LINE_SPEC, quoted_empty_is_null=False)
        valid = parsed.where(F.col("_reason").isNull()).select(*LINE_SPEC.column_names)
        bad = parsed.where(F.col("_reason").isNotNull()).select(
            "file", "line_no", F.col("_reason").alias("reason"), F.col("_text").alias("line"))
        s_valid = store.stage(valid, "inventory_parts", "append")
        s_bad = store.stage(bad, "quarantine", "append")
        mark = spark.createDataFrame([(batch_id, s_valid.n_rows, s_bad.n_rows)], BATCHES_SCHEMA)
        s_mark = store.stage(mark, "ingest_batches", "append")
        store.commit([s_valid, s_bad, s_mark])

    q = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    q.trigger(availableNow=True).start().awaitTermination()
    return store.read("inventory_parts", LINE_SPEC.schema())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the final results equal the computation over
# the whole line table at rest.

PART_QUANTITY_STREAM_TOTALS_SQL = """
SELECT part_num, count(*) AS n_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE is_spare), 0) AS BIGINT) AS spare_quantity
FROM inventory_parts GROUP BY part_num
"""

INVENTORY_PARTS_STREAM_INGEST_SQL = """
SELECT inventory_id, part_num, color_id, quantity, is_spare, img_url FROM inventory_parts
WHERE inventory_id IS NOT NULL AND part_num IS NOT NULL AND color_id IS NOT NULL
"""
