"""Loading a folder of CSV files into a relational database, each table wholly or not at all.

Spark's tasks write to a database in parallel, each in a transaction of its
own, so a load that stops halfway would leave some rows.  Here they fill a side
table.  One transaction of the database then copies it to the real table, and
only if all rows have arrived.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studgrid.model import SPECS
from studgrid.sources.csv_folder import csv_scan_inferred, csv_scan_typed
from studgrid.sources.files import table_files

# Column types of the database for Spark's types.  Text has no limit, so none is refused or cut.
_TYPES = {
    T.StringType: "CLOB", T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.BooleanType: "BOOLEAN", T.DoubleType: "DOUBLE PRECISION",
    T.DateType: "DATE", T.TimestampType: "TIMESTAMP", T.TimestampNTZType: "TIMESTAMP",
}


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class Database:
    """Statements run from the driver; ``properties`` holds the JDBC driver's class, user and the like."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str]):
        self.spark, self.url, self.properties = spark, url, properties

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        jvm.java.lang.Class.forName(self.properties["driver"])
        own = jvm.java.util.Properties()
        for name, value in self.properties.items():
            own.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, own)

    def together(self, statements: Sequence[str], last_count: int | None = None) -> None:
        """Run all statements in one transaction; none takes effect if one fails or the last changes another number of rows."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for text in statements:
                changed = statement.executeUpdate(text)
            if last_count is not None and changed != last_count:
                raise RuntimeError(f"{changed} rows arrived instead of {last_count}")
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def has(self, table: str) -> bool:
        connection = self._connect()
        try:
            return connection.getMetaData().getTables(None, None, table, None).next()
        finally:
            connection.close()

    def count(self, table: str) -> int:
        query = f"SELECT count(*) AS n FROM {_quoted(table)}"
        return int(self.spark.read.format("jdbc").options(url=self.url, query=query, **self.properties).load().first()[0])

    def read(self, table: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(url=self.url, dbtable=_quoted(table), **self.properties).load()


def load_table(rows: DataFrame, database: Database, table: str, mode: str = "create", batch_size: int = 1000) -> int:
    """Store all ``rows`` in ``table``, or none; returns their number.

    ``create`` refuses a table that exists; ``append`` adds to it, and creates
    it if there is none.
    """
    if mode not in ("create", "append"):
        raise ValueError(f"unknown mode {mode}")
    exists = database.has(table)
    if exists and mode == "create":
        raise ValueError(f"table {table} exists already")
    names = ", ".join(map(_quoted, rows.columns))
    columns = ", ".join(f"{_quoted(f.name)} {_TYPES[type(f.dataType)]}" for f in rows.schema.fields)
    side, seen = f"{table}_{uuid.uuid4().hex[:12]}", Observation()
    database.together([f"CREATE TABLE {_quoted(side)} ({columns})"])
    try:
        rows.observe(seen, F.count(F.lit(1)).alias("n")).write.format("jdbc").mode("append").options(
            url=database.url, dbtable=_quoted(side), batchsize=str(batch_size), **database.properties).save()
        create = [] if exists else [f"CREATE TABLE {_quoted(table)} ({columns})"]
        copy = f"INSERT INTO {_quoted(table)} ({names}) SELECT {names} FROM {_quoted(side)}"
        database.together([*create, copy], seen.get["n"])
    finally:
        database.together([f"DROP TABLE {_quoted(side)}"])
    return seen.get["n"]


def load_folder_to_database(spark: SparkSession, folder: str, url: str, properties: dict[str, str], mode: str = "create") -> DataFrame:
    """``(table_name, status, n_rows, n_stored, error)`` for every ``<table>.csv`` in ``folder``.

    Files with other endings are ignored.  Tables of the model are read with
    their declared types, others with inferred ones; empty text becomes null.
    A table that fails is recorded, and the others still load.
    """
    database, outcomes = Database(spark, url, properties), []
    for name, path in table_files(spark, folder, "csv").items():
        written, error = 0, None
        try:
            rows = csv_scan_typed(spark, path, name) if name in SPECS else csv_scan_inferred(spark, path)
            texts = {f.name: F.nullif(f"`{f.name}`", F.lit("")) for f in rows.schema.fields if isinstance(f.dataType, T.StringType)}
            written = load_table(rows.withColumns(texts) if texts else rows, database, name, mode)
        except Exception as exc:
            error = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
        outcomes.append((name, "failed" if error else "loaded", written, database.count(name) if database.has(name) else 0, error))
    return spark.createDataFrame(outcomes, "table_name string, status string, n_rows bigint, n_stored bigint, error string")
