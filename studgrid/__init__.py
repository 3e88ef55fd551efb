"""studgrid: a Spark-native warehouse for a toy-brick parts catalog.

The library turns the catalog's source extracts (colors, part categories,
themes, parts, part relationships, elements, sets, figures, inventories and
their junction tables, plus the report log) into a validated warehouse:
profiling and imputation, typed loads with key checks, a star-schema mart,
a parameterised category/color report with a timestamped history, and the
catalog analytics built on top of those tables.

Every operator is a function from DataFrames to DataFrames (or a job that
writes tables through :mod:`studgrid.sources.store`), expressed with the
DataFrame API so that Catalyst prunes, pushes down and plans the shuffles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
