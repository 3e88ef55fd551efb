"""A folder of Parquet tables with an append-only commit record.

Each write lands in a fresh version folder; the table only changes when a
commit row naming that folder is appended to the store's ``_commits`` log.
This gives the warehouse what its loads need without ever deleting files:

* ``create`` fails when the table already exists, ``append`` adds a version,
  ``overwrite`` replaces the table by a new version (the old one stays on
  disk, unreferenced);
* a write that dies before its commit leaves an unreferenced folder, so a
  partial write is never visible and a rerun simply writes again;
* several tables can be published together by one commit (all or none).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("batch", T.StringType()),
    ]
)


class TableExistsError(RuntimeError):
    pass


@dataclass
class Staged:
    """A written but not yet committed version of a table."""

    table_name: str
    path: str
    n_rows: int
    op: str


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    # -- commit log -----------------------------------------------------
    @property
    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def commits(self, refresh: bool = False) -> list:
        """All commit rows, oldest first (one row per committed write).

        The log is read once per store object and then kept in step with
        this object's own commits (one writer per store at a time).
        """
        if self._log is None or refresh:
            try:
                df = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commit_dir)
                self._log = sorted(df.collect(), key=lambda r: r.seq)
            except Exception as exc:
                if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                    self._log = []
                else:
                    raise
        return list(self._log)

    def _versions(self, name: str) -> list[str]:
        paths: list[str] = []
        for c in self.commits():
            if c.table_name != name:
                continue
            if c.op in ("create", "overwrite"):
                paths = [c.path]
            else:
                paths.append(c.path)
        return paths

    def exists(self, name: str) -> bool:
        return bool(self._versions(name)) or any(
            c.table_name == name for c in self.commits()
        )

    def tables(self) -> list[str]:
        return sorted({c.table_name for c in self.commits()})

    # -- reading and writing ----------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self._versions(name)
        if not paths:
            if schema is not None:
                return self.spark.createDataFrame([], schema)
            raise KeyError(f"table {name} is not in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def stage(self, df: DataFrame, name: str, op: str = "overwrite", count: bool = True) -> Staged:
        """Write ``df`` to a new version folder without publishing it.

        The row count is read from the written files' footers unless
        ``count`` is false (then it is recorded as -1).
        """
        if op not in ("create", "append", "overwrite"):
            raise ValueError(f"unknown write mode {op}")
        path = f"{self.root}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        n = self.spark.read.parquet(path).count() if count else -1
        return Staged(name, path, n, op)

    def commit(self, staged: list[Staged]) -> None:
        """Publish staged versions together with one commit write."""
        for s in staged:
            if s.op == "create" and self.exists(s.table_name):
                raise TableExistsError(f"table {s.table_name} already exists")
        batch = uuid.uuid4().hex
        base = time.time_ns()
        rows = [
            (base + i, s.table_name, s.op, s.path, s.n_rows, batch)
            for i, s in enumerate(staged)
        ]
        frame = self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
        frame.coalesce(1).write.mode("append").json(self._commit_dir)
        if self._log is not None:
            self._log.extend(Row(**dict(zip(_COMMIT_SCHEMA.fieldNames(), r))) for r in rows)

    def adopt(self, name: str, path: str) -> int:
        """Publish existing Parquet files as the first version of a new table, without copying.

        The files are only ever read; later appends add versions of their own.
        """
        if self.exists(name):
            raise TableExistsError(f"table {name} already exists")
        n = self.spark.read.parquet(path).count()
        self.commit([Staged(name, path, n, "create")])
        return n

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> int:
        """Stage and commit one table; returns the number of rows written."""
        if mode == "create" and self.exists(name):
            raise TableExistsError(f"table {name} already exists")
        s = self.stage(df, name, mode)
        self.commit([s])
        return s.n_rows


def declare_tables(store: TableStore, specs) -> None:
    """Create empty typed tables for every spec, all in one commit (fails if any exists)."""
    spark = store.spark
    store.commit([store.stage(spark.createDataFrame([], s.schema()), s.name, "create") for s in specs])


def create_table_if_absent(store: TableStore, spec) -> bool:
    """Create an empty typed table unless it exists; existing rows survive. True if created."""
    if store.exists(spec.name):
        return False
    store.write(store.spark.createDataFrame([], spec.schema()), spec.name, "create")
    return True


def register_views(store: TableStore, database: str) -> None:
    """Make every table of the store readable by name, as ``database.table``.

    Each name is a view of the table's current version.  Call it again after
    a load or rebuild to move the names to the new versions.
    """
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{store.root}/_database'")
    for name in store.tables():
        versions = [f"SELECT * FROM parquet.`{path}`" for path in store._versions(name)]
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {' UNION ALL '.join(versions)}")


def insert_select(store: TableStore, df: DataFrame, table: str, columns: list[str]) -> int:
    """Append ``df``'s rows to the listed columns of ``table`` (by name, not position)."""
    current = store.read(table)
    missing = [c for c in current.columns if c not in columns]
    from pyspark.sql import functions as F

    rows = df.select(*columns)
    for c in missing:
        rows = rows.withColumn(c, F.lit(None).cast(current.schema[c].dataType))
    return store.write(rows.select(*current.columns), table, "append")
