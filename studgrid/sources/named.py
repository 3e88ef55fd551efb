"""Tables readable by name through Spark's catalog, replaced only once their new rows are written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def publish(tables: dict[str, DataFrame], database: str) -> None:
    """Make every frame readable as ``database.<name>``, in place of what that name gave before.

    All rows are written first, to new folders in the database's location, and
    only then do the names move to them.  So a failed write changes no name, a
    frame may read the names that it replaces, and queries that still read the
    earlier rows can finish.  The earlier files stay until the warehouse's own
    clean-up removes them.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    location = spark.catalog.getDatabase(database).locationUri
    paths = {name: f"{location}/{name}/{uuid.uuid4().hex}" for name in tables}
    for name, rows in tables.items():
        rows.write.parquet(paths[name])
    for name, path in paths.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")
