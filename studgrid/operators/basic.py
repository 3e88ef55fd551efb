"""Small relational building blocks used by the catalog jobs.

They are one-line DataFrame expressions, named after the step they play in
the warehouse so that loads and reports read as the steps they perform.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studgrid.functions import name_equals
from studgrid.model import TableSpec


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns, renamed (``{source: target}``), in mapping order."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping.items()])


def filter_is_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is missing."""
    return df.where(F.col(col).isNull())


def filter_text_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose text equals ``value`` ignoring case and trailing spaces."""
    return df.where(name_equals(col, value))


def filter_all_equal(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Rows equal to every bound value; a null value matches nothing."""
    conds = [F.col(c) == F.lit(v) if v is not None else F.lit(False) for c, v in values.items()]
    return df.where(reduce(lambda a, b: a & b, conds))


def count_distinct(df: DataFrame, col: str, alias: str = "n") -> DataFrame:
    """One row with the exact number of distinct non-null values (0 for no rows)."""
    return df.agg(F.count_distinct(col).alias(alias))


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """The numeric columns (``kind='numeric'``) or the text and flag columns (``'text'``)."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    elif kind == "text":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    else:
        raise ValueError("kind must be 'numeric' or 'text'")
    return df.select(*keep)


def column_default(df: DataFrame, spec: TableSpec, defaults: dict[str, object]) -> DataFrame:
    """Add declared columns the rows lack, with their defaults (explicit nulls stay null)."""
    out = df
    for c in spec.columns:
        if c.name not in out.columns:
            value = defaults.get(c.name)
            expr = value if hasattr(value, "_jc") else F.lit(value)
            out = out.withColumn(c.name, expr.cast(c.dtype))
    return out.select(*spec.column_names)
