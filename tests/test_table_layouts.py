"""A table is the same whether it is one file or a folder of files."""

import os

from studgrid import runs
from studgrid.plans.catalog import sample_lines
from tests.conftest import data_dir


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    for name in ("report_log", "inventory_parts"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (runs.report_log_stream_latest, runs.report_log_stream_daily_runs, runs.part_quantity_stream_totals,
                runs.report_value_change_alerts):
        one, many = (sorted(map(str, job(spark, base).collect())) for base in (data_dir("sf0.001"), str(tmp_path)))
        assert one and one == many, job.__name__


def test_sample_stays_the_same_when_the_table_moves(spark, tmp_path):
    path = f"{data_dir('sf0.001')}/inventory_parts.parquet"
    os.symlink(path, tmp_path / "inventory_parts.parquet")
    one, other = (sorted(map(str, sample_lines(spark.read.parquet(p), 0.05).collect()))
                  for p in (path, f"{tmp_path}/inventory_parts.parquet"))
    assert one and one == other
