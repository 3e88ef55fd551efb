"""Change capture, upsert and schema conformance."""

import pytest
from pyspark.sql import functions as F

from studgrid.operators import changes, schemas

COLS = "set_num string, name string, year int"


def _old(spark):
    return spark.createDataFrame([("1-1", "A", 2000), ("2-1", "B", None), ("3-1", "C", 2002), ("4-1", "D ", 2003)], COLS)


def _new(spark):
    # Made-up extract: one renamed, one null-to-value, one deleted, one added, one unchanged.
    return spark.createDataFrame([("1-1", "A2", 2000), ("2-1", "B", 2001), ("4-1", "D ", 2003), ("5-1", "E", 2005)], COLS)


def test_change_types_and_columns(spark):
    got = {r.set_num: (r.change_type, r.changed_columns) for r in changes.change_capture(_old(spark), _new(spark), "set_num").collect()}
    assert got == {
        "1-1": ("update", ["name"]),
        "2-1": ("update", ["year"]),
        "3-1": ("delete", []),
        "5-1": ("insert", []),
    }


def test_applying_changes_gives_the_new_extract(spark):
    old, new = _old(spark), _new(spark)
    delta = changes.change_capture(old, new, "set_num")
    applied = changes.apply_changes(old, delta, new, "set_num")
    assert sorted(map(tuple, applied.collect()), key=repr) == sorted(map(tuple, new.collect()), key=repr)


def test_repeated_key_fails(spark):
    bad = _new(spark).unionByName(spark.createDataFrame([("1-1", "X", 1)], COLS))
    with pytest.raises(changes.BadExtractError):
        changes.change_capture(_old(spark), bad, "set_num")
    with pytest.raises(changes.BadExtractError):
        changes.upsert(_old(spark), bad, "set_num")


def test_upsert_keeps_missing_keys_and_is_idempotent(spark):
    once = changes.upsert(_old(spark), _new(spark), "set_num")
    twice = changes.upsert(once, _new(spark), "set_num")
    rows = {r.set_num: r for r in once.collect()}
    assert set(rows) == {"1-1", "2-1", "3-1", "4-1", "5-1"}
    assert rows["3-1"].name == "C" and rows["1-1"].name == "A2"
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_schema_conformance_statuses(spark):
    declared = _old(spark).schema
    found = _old(spark).drop("year").withColumnRenamed("name", "NAME").withColumn("extra", F.lit(1))
    found = found.withColumn("set_num", F.col("set_num"))
    rep = schemas.schema_conformance(spark, {"s": declared}, {"s": found})
    got = {(r.column_name, r.status) for r in rep.collect()}
    assert got == {("set_num", "ok"), ("name", "ok"), ("year", "missing"), ("extra", "extra")}
    retyped = _old(spark).withColumn("year", F.col("year").cast("bigint"))
    rep2 = schemas.schema_conformance(spark, {"s": declared}, {"s": retyped})
    assert {r.status for r in rep2.collect()} == {"ok", "type_mismatch"}
    assert schemas.loadable_tables(rep2) == []


def test_only_conforming_tables_are_loaded(spark):
    from studgrid.session import new_run_dir
    from studgrid.sources.store import TableStore

    declared = {"s": _old(spark).schema, "t": _old(spark).schema}
    extracts = {"s": _old(spark).withColumn("extra", F.lit(1)).withColumnRenamed("name", "NAME"), "t": _old(spark).drop("year")}
    rep = schemas.schema_conformance(spark, declared, extracts)
    store = TableStore(spark, new_run_dir(spark, "conform"))
    assert schemas.load_conforming(store, rep, extracts) == ["s"]
    assert store.read("s").columns == ["set_num", "name", "year"]
    assert not store.exists("t")
