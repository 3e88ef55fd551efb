"""Column expressions shared by the operators (all JVM-side built-ins)."""

from studgrid.functions.text import (
    edge_trim,
    name_equals,
    report_key,
    trimmed_key,
)

__all__ = [
    "edge_trim",
    "name_equals",
    "report_key",
    "trimmed_key",
]
