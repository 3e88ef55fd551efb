"""Bounded samples of labelled or plain rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """At most ``n`` rows with distinct keys, chosen by a hash of the key: the same for any partitioning.

    Rows without a key are never chosen.
    """
    return (
        rows.where(F.col(key).isNotNull())
        .orderBy(F.xxhash64(F.col(key), F.lit("sample")), *rows.columns)
        .limit(n)
        .dropDuplicates([key])
    )


def join_sample(documents: DataFrame, sample: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of a bounded sample, found by broadcasting its few ids instead of shuffling the texts."""
    return documents.join(F.broadcast(sample), key)
