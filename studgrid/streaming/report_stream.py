"""Streaming jobs over the report log: latest run per report, daily totals, alerts.

The log arrives as an append-only stream that may carry late rows (stamped
days before their neighbours) and replayed copies of runs.  Copies are
removed by log id with streaming state; each micro-batch stores the result
rows that it changed, so a restart from the checkpoint neither
loses nor double-counts rows, and late rows update the days or runs they
belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studgrid.functions import report_key
from studgrid.model import SPECS
from studgrid.operators.sizing import cut_lineage as _ckpt
from studgrid.operators.ordering import with_previous
from studgrid.sources.store import TableStore
from studgrid.streaming.updates import add_updates, current_rows

LOG_SCHEMA = SPECS["report_log"].schema()


def read_log_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """The log files landing in ``folder`` (names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query, checkpoint: str):
    q = query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


LATEST_SCHEMA = "report_key string, log_id bigint, report_date timestamp_ntz, result_value int, n_runs bigint"


def report_log_stream_latest(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Each report's latest run (greatest date, then log id) and distinct run count."""
    runs = (
        stream.where(F.col("report_name").isNotNull() & F.col("report_date").isNotNull())
        .dropDuplicates(["log_id"])
        .withColumn("report_key", report_key("report_name"))
    )
    agg = runs.groupBy("report_key").agg(
        F.max(F.struct("report_date", "log_id", "result_value")).alias("_last"), F.count("*").alias("n_runs")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "report_key",
            F.col("_last.log_id").alias("log_id"),
            F.col("_last.report_date").alias("report_date"),
            F.col("_last.result_value").alias("result_value"),
            "n_runs",
        )
        add_updates(store, "report_latest", updates, batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return current_rows(store, "report_latest", ["report_key"], LATEST_SCHEMA)


DAILY_SCHEMA = "report_key string, run_date date, n_runs bigint, total_value bigint"


def report_log_stream_daily_runs(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Runs and summed results per report and calendar day, late rows included."""
    runs = (
        stream.where(F.col("report_name").isNotNull() & F.col("report_date").isNotNull())
        .dropDuplicates(["log_id"])
        .select(report_key("report_name").alias("report_key"), F.to_date("report_date").alias("run_date"), "result_value")
    )
    agg = runs.groupBy("report_key", "run_date").agg(
        F.count("*").alias("n_runs"), F.sum("result_value").cast("bigint").alias("total_value")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_updates(store, "report_daily_runs", batch, batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return current_rows(store, "report_daily_runs", ["report_key", "run_date"], DAILY_SCHEMA)


RUNS_SCHEMA = "report_key string, log_id bigint, report_date timestamp_ntz, result_value int"
ALERTS_SCHEMA = "log_id bigint, report_key string, report_date timestamp_ntz, previous_value int, result_value int"


def _month(col: str = "report_date"):
    return F.date_trunc("month", F.col(col).cast("timestamp"))


def alerts_for(runs: DataFrame, min_change: float, min_ratio: float, carry: DataFrame | None = None) -> DataFrame:
    """Runs whose value moved by at least ``min_change`` and ``min_ratio`` x |previous|."""
    prev = with_previous(runs, "report_key", "report_date", "log_id", "result_value", carry=carry)
    delta = F.abs(F.col("result_value") - F.col("previous_value"))
    return prev.where(
        F.col("previous_value").isNotNull()
        & (delta >= F.lit(min_change))
        & (delta >= F.lit(min_ratio) * F.abs(F.col("previous_value")))
    ).select("log_id", "report_key", "report_date", "previous_value", "result_value")


def report_value_change_alerts(
    stream: DataFrame, store: TableStore, checkpoint: str, min_change: float = 5, min_ratio: float = 0.2
) -> DataFrame:
    """Alerts on sharp moves between consecutive runs, corrected as late rows arrive.

    Each micro-batch adds its new runs to a runs table and recomputes alerts
    only from the earliest month that gained a run, per report; the month
    before that contributes just its last run.  Runs and alerts are
    committed together, so a repeated batch changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        runs = store.read("report_runs", RUNS_SCHEMA)
        new = (
            batch.where(
                F.col("report_name").isNotNull() & F.col("report_date").isNotNull() & F.col("result_value").isNotNull()
            )
            .dropDuplicates(["log_id"])
            .select(report_key("report_name").alias("report_key"), "log_id", "report_date", "result_value")
            .join(runs.select("log_id"), "log_id", "left_anti")
        )
        new = _ckpt(new)
        if new.isEmpty():
            return
        staged_runs = store.stage(new.select(*runs.columns), "report_runs", "append")
        all_runs = runs.unionByName(new.select(*runs.columns))
        since = new.groupBy("report_key").agg(F.min(_month()).alias("_from"))
        scoped = all_runs.join(since, "report_key").withColumn("_m", _month())
        recent = scoped.where(F.col("_m") >= F.col("_from")).drop("_m", "_from")
        carry = (
            scoped.where(F.col("_m") < F.col("_from"))
            .groupBy("report_key")
            .agg(F.max(F.struct("report_date", "log_id", "result_value")).alias("_c"))
            .select("report_key", F.col("_c.result_value").alias("_carry_value"))
        )
        fresh = alerts_for(recent, min_change, min_ratio, carry)
        old = store.read("report_alerts", ALERTS_SCHEMA)
        kept = old.join(since, "report_key", "left").where(F.col("_from").isNull() | (_month() < F.col("_from"))).drop("_from")
        staged_alerts = store.stage(kept.unionByName(fresh), "report_alerts", "overwrite")
        store.commit([staged_runs, staged_alerts])

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return store.read("report_alerts", ALERTS_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): each stream's final result equals the same
# computation over the whole log at rest.

_RUNS_AT_REST = """
    SELECT DISTINCT log_id, lower(rtrim(report_name)) AS report_key, report_date, result_value
    FROM report_log WHERE report_name IS NOT NULL AND report_date IS NOT NULL
"""

REPORT_LOG_STREAM_LATEST_SQL = f"""
SELECT report_key, log_id, report_date, result_value, n_runs FROM (
    SELECT *, row_number() OVER (PARTITION BY report_key ORDER BY report_date DESC, log_id DESC) AS rn,
           count(*) OVER (PARTITION BY report_key) AS n_runs
    FROM ({_RUNS_AT_REST})
) WHERE rn = 1
"""

REPORT_LOG_STREAM_DAILY_RUNS_SQL = f"""
SELECT report_key, CAST(report_date AS DATE) AS run_date, count(*) AS n_runs,
       CAST(sum(result_value) AS BIGINT) AS total_value
FROM ({_RUNS_AT_REST}) GROUP BY 1, 2
"""

REPORT_VALUE_CHANGE_ALERTS_SQL = f"""
SELECT log_id, report_key, report_date, previous_value, result_value FROM (
    SELECT *, lag(result_value) OVER (PARTITION BY report_key ORDER BY report_date, log_id) AS previous_value
    FROM ({_RUNS_AT_REST}) WHERE result_value IS NOT NULL
) WHERE previous_value IS NOT NULL
  AND abs(result_value - previous_value) >= 5
  AND abs(result_value - previous_value) >= 0.2 * abs(previous_value)
"""
