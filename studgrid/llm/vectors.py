"""Embedding vectors as whole numbers, so that sums and comparisons are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.llm.store import wider

# Larger components could push exact sums of products beyond 64 bits.
LIMIT = 2**24


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``rows`` with ``parts`` for ``vector``: each component ``x`` as floor(scale * x), in 32 bits.

    Rows are left out if their vector is null or has a component that is null,
    not finite, or ``LIMIT`` or more in size once scaled.
    """
    others = rows.drop(vector)
    schema = wider(others.schema, parts="binary")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(lengths))
            values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
            usable = np.abs(values) < LIMIT
            bad = np.append(0, np.cumsum(~usable))
            good = (bad[ends[1:]] == bad[ends[:-1]]) & column.is_valid().to_numpy(zero_copy_only=False)
            data = np.where(usable, values, 0).astype(np.int32)
            parts = [data[ends[i]:ends[i + 1]].tobytes() for i in np.flatnonzero(good)]
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([*kept.columns[:-1], pa.array(parts, pa.binary())], names=schema.fieldNames())

    return rows.select(*others.columns, F.col(vector).cast("array<double>")).mapInArrow(work, schema)


def matrix(parts: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows of 64-bit numbers; shorter ones are filled up with zeros."""
    vectors = parts.to_pylist()
    width = max([len(v) // 4 for v in vectors], default=0) if width is None else width
    return np.frombuffer(b"".join(v.ljust(4 * width, b"\0") for v in vectors), np.int32).reshape(-1, width).astype(np.int64)
