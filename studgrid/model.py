"""The declared source model: columns, types, lengths, keys and links.

One declarative description drives typed reads, table declarations and
every constraint check, so the checks never hard-code table knowledge.
Types are Spark SQL type names; ids are 64-bit (``bigint``) and counts and
years 32-bit (``int``), as the extracts carry them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    nullable: bool = True
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, _spark_type(c.dtype), True) for c in self.columns]
        )


@dataclass(frozen=True)
class Link:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    blocking: bool = True

    @property
    def relation(self) -> str:
        return (
            f"{self.child_table}.{self.child_column} -> "
            f"{self.parent_table}.{self.parent_column}"
        )


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def _spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def _c(name: str, dtype: str, nullable: bool = True, max_len: int | None = None) -> Column:
    if dtype == "string" and max_len is None:
        max_len = DEFAULT_STRING_LIMIT
    return Column(name, dtype, nullable, max_len)


# Character limit of a string column that declares none.
DEFAULT_STRING_LIMIT = 255

# The tables of the catalog.  Column limits are the widest length any
# declaration of the column allows; "not null" marks the required columns.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        TableSpec(
            "colors",
            (
                _c("id", "bigint", False),
                _c("name", "string", max_len=200),
                _c("rgb", "string", max_len=6),
                _c("is_trans", "boolean"),
                _c("num_parts", "int"),
                _c("num_sets", "int"),
                _c("y1", "int"),
                _c("y2", "int"),
            ),
            ("id",),
        ),
        TableSpec(
            "part_categories",
            (_c("id", "bigint", False), _c("name", "string", max_len=200)),
            ("id",),
        ),
        TableSpec(
            "themes",
            (
                _c("id", "bigint", False),
                _c("name", "string", max_len=100),
                _c("parent_id", "bigint"),
            ),
            ("id",),
        ),
        TableSpec(
            "parts",
            (
                _c("part_num", "string", False),
                _c("name", "string", max_len=250),
                _c("part_cat_id", "bigint", False),
                _c("part_material", "string", max_len=50),
            ),
            ("part_num",),
        ),
        TableSpec(
            "part_relationships",
            (
                _c("rel_type", "string", max_len=1),
                _c("child_part_num", "string", False),
                _c("parent_part_num", "string", False),
            ),
        ),
        TableSpec(
            "elements",
            (
                _c("element_id", "string", False),
                _c("part_num", "string", False),
                _c("color_id", "bigint", False),
                _c("design_id", "bigint"),
            ),
            ("element_id",),
        ),
        TableSpec(
            "set_catalog",
            (
                _c("set_num", "string", False),
                _c("name", "string", max_len=256),
                _c("year", "int"),
                _c("theme_id", "bigint", False),
                _c("num_parts", "int"),
                _c("img_url", "string", max_len=300),
            ),
            ("set_num",),
        ),
        TableSpec(
            "minifigs",
            (
                _c("fig_num", "string", False),
                _c("name", "string", max_len=256),
                _c("num_parts", "int"),
                _c("img_url", "string", max_len=300),
            ),
            ("fig_num",),
        ),
        TableSpec(
            "inventories",
            (
                _c("id", "bigint", False),
                _c("version", "int"),
                _c("set_num", "string", False),
            ),
            ("id",),
        ),
        TableSpec(
            "inventory_sets",
            (
                _c("inventory_id", "bigint", False),
                _c("set_num", "string", False),
                _c("quantity", "int"),
            ),
            ("inventory_id", "set_num"),
        ),
        TableSpec(
            "inventory_minifigs",
            (
                _c("inventory_id", "bigint", False),
                _c("fig_num", "string", False),
                _c("quantity", "int"),
            ),
            ("inventory_id", "fig_num"),
        ),
        TableSpec(
            "inventory_parts",
            (
                _c("inventory_id", "bigint", False),
                _c("part_num", "string", False),
                _c("color_id", "bigint", False),
                _c("quantity", "int"),
                _c("is_spare", "boolean"),
                _c("img_url", "string", max_len=500),
            ),
        ),
        TableSpec(
            "report_log",
            (
                _c("log_id", "bigint", False),
                _c("report_name", "string"),
                _c("report_date", "timestamp_ntz"),
                _c("result_value", "int"),
            ),
            ("log_id",),
        ),
    )
}

# The source tables that the loads and checks cover (the report log is the warehouse's own output).
SOURCE_TABLES: tuple[str, ...] = (
    "colors",
    "part_categories",
    "themes",
    "parts",
    "part_relationships",
    "elements",
    "set_catalog",
    "minifigs",
    "inventories",
    "inventory_sets",
    "inventory_parts",
)
# The same with the figures of inventories.
CATALOG_TABLES: tuple[str, ...] = SOURCE_TABLES + ("inventory_minifigs",)
ALL_TABLES: tuple[str, ...] = SOURCE_TABLES + ("report_log",)

# Tables whose first column is a single-column primary key.
SINGLE_KEYS: dict[str, str] = {
    "themes": "id",
    "colors": "id",
    "part_categories": "id",
    "parts": "part_num",
    "elements": "element_id",
    "set_catalog": "set_num",
    "minifigs": "fig_num",
    "inventories": "id",
}
COMPOSITE_KEYS: dict[str, tuple[str, ...]] = {"inventory_sets": ("inventory_id", "set_num")}

# Every link between source tables (child -> parent).  The inventories-to-set
# link is known to be broken by figure inventories, so it is reported but
# does not block a load.
LINKS: tuple[Link, ...] = (
    Link("parts", "part_cat_id", "part_categories", "id"),
    Link("part_relationships", "child_part_num", "parts", "part_num"),
    Link("part_relationships", "parent_part_num", "parts", "part_num"),
    Link("elements", "part_num", "parts", "part_num"),
    Link("elements", "color_id", "colors", "id"),
    Link("set_catalog", "theme_id", "themes", "id"),
    Link("themes", "parent_id", "themes", "id"),
    Link("inventories", "set_num", "set_catalog", "set_num", blocking=False),
    Link("inventory_sets", "inventory_id", "inventories", "id"),
    Link("inventory_sets", "set_num", "set_catalog", "set_num"),
    Link("inventory_parts", "inventory_id", "inventories", "id"),
    Link("inventory_parts", "part_num", "parts", "part_num"),
    Link("inventory_parts", "color_id", "colors", "id"),
)


def required_columns(tables=SOURCE_TABLES) -> list[tuple[str, str]]:
    """(table, column) pairs the model declares not null, in model order."""
    out = []
    for t in tables:
        for c in SPECS[t].columns:
            if not c.nullable:
                out.append((t, c.name))
    return out


def length_limits(tables=SOURCE_TABLES) -> list[tuple[str, str, int]]:
    """(table, column, limit) for every string column of the given tables."""
    return [
        (t, c.name, c.max_len)
        for t in tables
        for c in SPECS[t].columns
        if c.dtype == "string" and c.max_len is not None
    ]
