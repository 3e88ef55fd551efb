"""Loads: isolation, create/append semantics, phased policies, resumption, the store."""

import os

import pytest
from studgrid.session import local_path, new_run_dir
from studgrid.sources.store import TableExistsError, TableStore
from tests.conftest import data_dir

SMALL = ("colors", "part_categories", "themes", "parts", "inventories", "inventory_sets", "set_catalog")


def _folder(spark):
    folder = new_run_dir(spark, "extracts")
    for n in ("colors", "part_categories", "themes"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet").write.parquet(f"{folder}/{n}.parquet")
    os.makedirs(local_path(folder), exist_ok=True)
    with open(os.path.join(local_path(folder), "notes.txt"), "w") as fh:
        fh.write("not a table\n")
    return folder


def test_store_create_refuses_existing(spark):
    store = TableStore(spark, new_run_dir(spark, "store"))
    df = spark.range(3)
    store.write(df, "t", "create")
    with pytest.raises(TableExistsError):
        store.write(df, "t", "create")
    store.write(df, "t", "append")
    assert store.read("t").count() == 6
    store.write(df, "t", "overwrite")
    assert store.read("t").count() == 3


def test_adopted_files_are_read_not_copied(spark):
    src = new_run_dir(spark, "given")
    spark.range(5).write.parquet(src)
    store = TableStore(spark, new_run_dir(spark, "adopt"))
    assert store.adopt("t", src) == 5
    store.write(spark.range(2), "t", "append")
    assert store.read("t").count() == 7
    assert spark.read.parquet(src).count() == 5
    with pytest.raises(TableExistsError):
        store.adopt("t", src)
