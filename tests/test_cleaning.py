"""Imputation rules and the cleaning job's laws."""

import math

from pyspark.sql import functions as F

from studgrid import runs
from studgrid.operators import impute
from tests.conftest import data_dir


def test_mean_fill_widens_only_columns_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, 10, None, float("nan")), (2, 20, 4, 1.0), (3, 30, 6, 3.0)], "id long, a int, b int, c double"
    )
    out = impute.impute_mean(df)
    assert dict(out.dtypes) == {"id": "bigint", "a": "int", "b": "double", "c": "double"}
    rows = {r.id: r for r in out.collect()}
    assert rows[1].b == 5.0 and rows[1].c == 2.0
    assert rows[2].b == 4.0 and rows[3].a == 30
    again = impute.impute_mean(out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_mode_fill_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame(
        [("b", True, None), ("a", False, None), ("b", False, None), ("a", True, None), (None, None, None)],
        "s string, f boolean, empty string",
    )
    out = impute.impute_mode(df).collect()
    last = [r for r in out if r.empty is None and r.s == "a" and r.f is False]
    assert len(last) == 2
    assert all(r.empty is None for r in out)


def test_mode_is_case_and_space_sensitive(spark):
    df = spark.createDataFrame([("X",), ("x",), ("x ",), ("X",), (None,)], "s string")
    assert [r.s for r in impute.impute_mode(df).collect()].count("X") == 3


def test_mean_fill_of_root_themes_gets_the_mean(spark):
    df = runs.impute_mean_numeric(spark, data_dir("sf0.001"))
    mean_y1 = spark.read.parquet(data_dir("sf0.001") + "/colors.parquet").agg(F.avg("y1")).first()[0]
    got = df.agg(F.avg("y1")).first()[0]
    assert math.isclose(got, mean_y1, rel_tol=1e-12)
