"""CSV folders, relational helpers and table declarations."""

import os

import pytest
from pyspark.sql import functions as F

from studgrid.model import SPECS
from studgrid.operators import basic
from studgrid.session import new_run_dir
from studgrid.sources.store import TableExistsError, TableStore, create_table_if_absent, declare_tables, insert_select


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "A ", None), (2, "b", 3), (3, "a", 3)], "id long, name string, x long")
    assert [r.k for r in basic.project_rename(df, {"id": "k"}).collect()] == [1, 2, 3]
    assert basic.filter_is_null(df, "x").count() == 1
    assert {r.id for r in basic.filter_text_equals(df, "name", "a").collect()} == {1, 3}
    assert basic.filter_all_equal(df, {"x": 3, "name": "b"}).count() == 1
    assert basic.filter_all_equal(df, {"x": None}).count() == 0
    assert basic.count_distinct(df.limit(0), "x").first().n == 0
    assert basic.select_by_type(df, "numeric").columns == ["id", "x"]
    assert basic.select_by_type(df, "text").columns == ["name"]
    log = spark.createDataFrame([(7, "r", 1)], "log_id long, report_name string, result_value int")
    filled = basic.column_default(log, SPECS["report_log"], {"report_date": F.lit("2026-01-01 10:00:00")})
    assert filled.columns == SPECS["report_log"].column_names and filled.first().report_date is not None


def test_declare_and_insert_select(spark):
    store = TableStore(spark, new_run_dir(spark, "decl"))
    declare_tables(store, [SPECS["colors"], SPECS["report_log"]])
    assert store.read("colors").count() == 0
    with pytest.raises(TableExistsError):
        declare_tables(store, [SPECS["colors"]])
    assert not create_table_if_absent(store, SPECS["report_log"])
    rows = spark.createDataFrame([("x", 1)], "report_name string, log_id long")
    assert insert_select(store, rows, "report_log", ["log_id", "report_name"]) == 1
    got = store.read("report_log").first()
    assert (got.log_id, got.report_name, got.result_value) == (1, "x", None)
