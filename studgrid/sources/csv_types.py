"""Typed tables from CSV files without declared schemas, keeping codes that only look like numbers.

Spark's own inference turns ``006400`` into 6400 and ``12E3`` into 12000.  Here
a column becomes a number only if every value prints again as it was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studgrid.sources.csv_folder import READ_OPTIONS, csv_rewrite
from studgrid.sources.files import table_files

# Plain decimals without leading zeros; a double holds 15 digits exactly.
_DECIMAL = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
_DIGITS = 15
_WHOLE = r"\A-?[0-9]+\z"
# In the order in which they are tried, each with its bit in ``_fitting``.
KINDS = {"boolean": 1, "bigint": 2, "double": 4}
_LONGEST = len(str(-2**63))


def _fitting(c: Column) -> Column:
    """The bits of all types that fit a value.

    Casts are tried on digits only, since one that fails costs far more than the patterns.
    """
    whole = c.rlike(_WHOLE) & F.coalesce(c.try_cast("bigint").cast("string") == c, F.lit(False))
    digits = F.length(F.translate(c, "-.", ""))
    return (
        F.when(F.length(c) > _LONGEST, 0)
        .when(whole, F.when(digits <= _DIGITS, KINDS["bigint"] + KINDS["double"]).otherwise(KINDS["bigint"]))
        .when(F.lower(c).isin("true", "false"), KINDS["boolean"])
        .when(c.rlike(_DECIMAL) & (digits <= _DIGITS), KINDS["double"])
        .otherwise(0)
    )


def _column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def read_text_columns(spark: SparkSession, path: str, defaults: dict[str, object]) -> DataFrame:
    """A headed CSV with every column as text, an empty field as null, and absent columns added with their default."""
    rows = spark.read.options(**READ_OPTIONS).csv(path)
    rows = rows.select(*(F.when(_column(c) != "", _column(c)).alias(c) for c in rows.columns))
    text = lambda value: str(value).lower() if isinstance(value, bool) else None if value is None else str(value)
    return rows.select("*", *(F.lit(text(v)).cast("string").alias(c) for c, v in defaults.items() if c not in rows.columns))


def infer_types(rows: DataFrame) -> list[tuple[str, str, int, int]]:
    """``(column, type, values, nulls)`` of each text column, from one pass over all rows."""
    names = rows.columns
    measures = [F.count("*").alias("n")]
    for i, name in enumerate(names):
        measures.append(F.count(_column(name)).alias(f"n{i}"))
        measures.append(F.bit_and(F.when(_column(name).isNotNull(), _fitting(_column(name)))).alias(f"fit{i}"))
    found = rows.agg(*measures).first()
    # Without values nothing fits, as the bits over no values are null.
    return [(name, next((kind for kind, bit in KINDS.items() if (found[f"fit{i}"] or 0) & bit), "string"), found[f"n{i}"],
             found["n"] - found[f"n{i}"]) for i, name in enumerate(names)]


def _printed(rows: DataFrame) -> DataFrame:
    """``rows`` with doubles as plain decimals, since Spark writes large and small ones with an exponent."""
    plain = lambda c: F.regexp_replace(_column(c).cast("decimal(30,15)").cast("string"), r"\.?0+$", "")
    return rows.select(*(plain(c).alias(c) if kind == "double" else _column(c) for c, kind in rows.dtypes))


def infer_csv_folder(spark: SparkSession, folder: str, typed: str, rewritten: str,
                     defaults: dict[str, dict[str, object]] | None = None) -> DataFrame:
    """Store each ``<table>.csv`` of ``folder`` as a typed table and write it back as CSV; return all columns' types.

    A file may be a folder of part files, which are read in parallel.
    ``defaults`` gives values, by table and column, for columns that a file
    lacks.  Typed tables go to ``typed`` as Parquet, headed CSV to
    ``rewritten``; both are new folders.  Empty text becomes null.

    The result is ``(table_name, column_name, inferred_type, n_values, n_nulls)``.
    """
    report = []
    for table, path in table_files(spark, folder, "csv").items():
        text = read_text_columns(spark, path, (defaults or {}).get(table, {}))
        columns = infer_types(text)
        text.select(*(_column(name).cast(kind).alias(name) for name, kind, _, _ in columns)).write.parquet(f"{typed}/{table}.parquet")
        csv_rewrite(_printed(spark.read.parquet(f"{typed}/{table}.parquet")), f"{rewritten}/{table}.csv")
        report += [(table, *column) for column in columns]
    return spark.createDataFrame(
        report, "table_name string, column_name string, inferred_type string, n_values bigint, n_nulls bigint")
