"""Missing-value imputation: column means for numbers, modes for text and flags.

Which columns hold nulls, and their fill values, are found by aggregations
that return one small row per table (means) or one row per column (modes);
the fill itself is a single projection, so the table is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studgrid.operators.profile import is_missing


def _numeric(df: DataFrame, exclude) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def _text_or_flag(df: DataFrame, exclude) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.StringType, T.BooleanType)) and f.name not in exclude
    ]


def mean_fill_values(df: DataFrame, exclude=()) -> dict[str, float | None]:
    """Mean of the present values of every numeric column holding a null (or NaN)."""
    cols = _numeric(df, exclude)
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        present = F.when(~is_missing(df, c), F.col(c).cast("double"))
        aggs += [F.count_if(is_missing(df, c)).alias(f"_n{i}"), F.avg(present).alias(f"_m{i}")]
    row = df.agg(*aggs).first()
    return {c: row[f"_m{i}"] for i, c in enumerate(cols) if row[f"_n{i}"] > 0}


def impute_mean(df: DataFrame, exclude=(), fills: dict | None = None) -> DataFrame:
    """Fill numeric nulls with the column mean; filled columns become double.

    Columns without nulls keep their type.  A column with no present value
    stays null.  Non-null cells never change, and filling again is a no-op.
    """
    fills = mean_fill_values(df, exclude) if fills is None else fills
    out = []
    for f in df.schema.fields:
        if f.name in fills:
            c = F.col(f.name).cast("double")
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                c = F.nanvl(c, F.lit(None).cast("double"))
            out.append(F.coalesce(c, F.lit(fills[f.name]).cast("double")).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def mode_fill_values(df: DataFrame, exclude=()) -> dict[str, object]:
    """Most frequent present value of every text or boolean column holding a null.

    Ties go to the smallest value (false before true; text in code-point
    order).  Each column's values are counted by a shuffled aggregation and
    the top one is taken by a per-partition top-1, so near-unique columns
    spill instead of building one in-memory map.
    """
    cols = _text_or_flag(df, exclude)
    if not cols:
        return {}
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    fills = {}
    for c in cols:
        if nulls[c] == 0:
            continue
        top = (
            df.where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count("*").alias("_n"))
            .orderBy(F.desc("_n"), F.asc(c))
            .limit(1)
            .collect()
        )
        fills[c] = top[0][c] if top else None
    return fills


def impute_mode(df: DataFrame, exclude=(), fills: dict | None = None) -> DataFrame:
    """Fill text and boolean nulls with the column mode; numeric columns untouched."""
    fills = mode_fill_values(df, exclude) if fills is None else fills
    out = []
    for f in df.schema.fields:
        if f.name in fills and fills[f.name] is not None:
            out.append(F.coalesce(F.col(f.name), F.lit(fills[f.name]).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def impute_all(df: DataFrame, exclude=()) -> DataFrame:
    """Mean for numbers, then mode for text and flags (the cleaning rule)."""
    return impute_mode(impute_mean(df, exclude), exclude)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the two imputation jobs on the catalog:
# means on colors (whose year columns hold nulls) and modes on the line table
# (whose spare flag and image link hold nulls).

IMPUTE_MEAN_COLORS_SQL = """
SELECT id, name, rgb, is_trans, num_parts, num_sets,
       coalesce(CAST(y1 AS DOUBLE), (SELECT avg(y1) FROM colors)) AS y1,
       coalesce(CAST(y2 AS DOUBLE), (SELECT avg(y2) FROM colors)) AS y2
FROM colors
"""

IMPUTE_MODE_INVENTORY_PARTS_SQL = """
SELECT inventory_id, part_num, color_id, quantity,
       coalesce(is_spare, (SELECT is_spare FROM inventory_parts WHERE is_spare IS NOT NULL
                           GROUP BY 1 ORDER BY count(*) DESC, is_spare LIMIT 1)) AS is_spare,
       coalesce(img_url, (SELECT img_url FROM inventory_parts WHERE img_url IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, img_url LIMIT 1)) AS img_url
FROM inventory_parts
"""
