"""Types found in CSV folders, on values made up for these tests."""

from pyspark.sql import functions as F
from studgrid.sources.csv_types import KINDS, _fitting

COLUMNS = {
    "flag": (["true", "FALSE", None], "boolean"),
    "whole": (["-9223372036854775808", "0", "17"], "bigint"),
    "too_long": (["9223372036854775808", "1", "2"], "string"),
    "code": (["006400", "12", None], "string"),
    "exponent": (["12E3", "1", "2"], "string"),
    "plus": (["+1", "2", "3"], "string"),
    "spaced": ([" 1", "2", "3"], "string"),
    "ends_with_break": (["1.5\n", "2", "3"], "string"),
    "share": (["0.25", "123456789.5", "-3"], "double"),
    "tiny": (["0.00000000000001", "100", None], "double"),
    "sixteen": (["0.123456789012345", "1", "2"], "string"),
    "nothing": ([None, None, None], "string"),
    "text": (['a "b", c', " line\nbreak ", "true"], "string"),
}


def test_each_value_names_all_types_that_fit_it(spark):
    fits = {"TRUE": {"boolean"}, "12": {"bigint", "double"}, "-0": {"double"}, "1234567890123456": {"bigint"}, "0.5": {"double"},
            "-9223372036854775808": {"bigint"}, "9223372036854775808": set(), "007": set(), "1e3": set(), "": set(), "3001a": set(),
            "a longer text than any number": set()}
    rows = spark.createDataFrame([(v,) for v in fits], "v string").select("v", _fitting(F.col("v")).alias("bits")).collect()
    assert {r.v: {kind for kind, bit in KINDS.items() if r.bits & bit} for r in rows} == fits
