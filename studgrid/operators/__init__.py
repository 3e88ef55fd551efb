"""Generic DataFrame operators, independent of the catalog's tables.

* ``profile``: null counts, table profiles, text-length profiles.
* ``impute``: mean filling for numbers, mode filling for text and flags.
* ``constraints``: not-null, length, key and link checks; text keys to integers.
* ``orphans``, ``dedup``, ``changes``, ``schemas``: orphan keys, repeated rows, extract changes, schema checks.
* ``basic``: small relational steps (projections, filters, defaults, type selection).
* ``ranking``: top-k with ties, exact order statistics from histograms, hashed sampling coins.
* ``ordering``: previous row per group without sorting a whole group in one task.
* ``numbering``: dense row numbers without a global window.
* ``graph``: transitive closure, connected components, parent walks.
* ``sizing``: size-checked broadcasts, lineage cuts, aggregation-preserving anti joins.
"""
