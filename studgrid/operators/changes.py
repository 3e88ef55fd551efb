"""Keyed table changes: comparing two extracts and merging an extract into a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BadExtractError(ValueError):
    """An extract holds a null or repeated key."""


def assert_unique_key(df: DataFrame, key: str, label: str = "extract") -> None:
    """Fail when ``key`` is null or repeated in ``df`` (at most one row reaches the driver)."""
    bad = (
        df.groupBy(key)
        .agg(F.count("*").alias("_n"))
        .where(F.col(key).isNull() | (F.col("_n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise BadExtractError(f"{label} has a null or repeated {key}: {bad[0][key]!r}")


def change_capture(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys inserted, deleted or updated between two extracts, with the changed columns.

    Both extracts are checked for null or repeated keys first.  One full
    outer join on the key compares every column null-safely; the changed
    columns are listed in table order.
    """
    assert_unique_key(old, key, "old extract")
    assert_unique_key(new, key, "new extract")
    cols = [c for c in old.columns if c != key]
    o = old.select(F.col(key).alias("_k"), *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_o"))
    n = new.select(F.col(key).alias("_k"), *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_n"))
    j = o.join(n, "_k", "full_outer")
    diff = F.array_compact(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in cols])
    )
    kind = (
        F.when(F.col("_in_o").isNull(), F.lit("insert"))
        .when(F.col("_in_n").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    out = j.select(
        F.col("_k").alias(key),
        kind.alias("change_type"),
        F.when(kind == "update", diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where((F.col("change_type") != "update") | (F.size("changed_columns") > 0))


def upsert(table: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """Rows of ``extract`` replace or add keys; keys it lacks keep their table row."""
    assert_unique_key(extract, key)
    kept = table.join(extract.select(key), key, "left_anti")
    return extract.select(*table.columns).unionByName(kept)


def apply_changes(old: DataFrame, changes: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Old extract with the captured changes applied (rows taken from ``new``)."""
    touched = changes.select(key)
    unchanged = old.join(touched, key, "left_anti")
    incoming = new.join(changes.where(F.col("change_type") != "delete").select(key), key, "left_semi")
    return reduce(lambda a, b: a.unionByName(b), [unchanged, incoming])
