"""A folder of CSV files loaded into a database that lives inside the test's own process; all rows are made up."""

import uuid

import pytest
from pyspark.sql import functions as F
from studgrid.runs import EMBEDDED_DB_DRIVER
from studgrid.sources.database_load import Database, load_table

DRIVER = {"driver": EMBEDDED_DB_DRIVER}


@pytest.fixture
def url():
    return f"jdbc:derby:memory:load_{uuid.uuid4().hex[:12]};create=true"


def outcomes(found):
    return {r.table_name: (r.status, r.n_rows, r.n_stored, r.error is None) for r in found.collect()}


def test_a_write_that_fails_halfway_stores_nothing(spark, url):
    database = Database(spark, url, DRIVER)
    rows = spark.range(0, 5000, 1, 4)
    late = rows.select(F.when(F.col("id") == 4999, F.raise_error(F.lit("made up to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up to fail"):
        load_table(late, database, "numbers")
    assert not database.has("numbers")
    assert load_table(rows, database, "numbers") == 5000
    with pytest.raises(Exception, match="made up to fail"):
        load_table(late, database, "numbers", "append")
    assert database.count("numbers") == 5000


def test_rows_that_did_not_arrive_undo_the_copy(spark, url):
    database = Database(spark, url, DRIVER)
    load_table(spark.range(3), database, "numbers")
    with pytest.raises(RuntimeError, match="3 rows arrived instead of 4"):
        database.together(['INSERT INTO "numbers" SELECT "id" FROM "numbers"'], 4)
    assert database.count("numbers") == 3
