"""Quality classifier: ordinal regression on graded ratings.

A rating is taken as a cut of a hidden quality, which is linear in hashed
pieces of the text.  All grades share the weights; ordered thresholds separate
them.  This gives each document an expected grade and the probability that its
grade is at least a wanted one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.llm.linear import descend, sigmoid
from studgrid.llm.sampling import join_sample, sample_ids
from studgrid.llm.store import wider
from studgrid.llm.words import TextBlock, mix, text_blocks

BUCKETS = 2048
_ROWS = 1000


def text_features(block: TextBlock) -> np.ndarray:
    """Roots of the shares of hashed pieces: three-byte runs, and words that repeat one of the last two."""
    n = len(block)
    text = np.repeat(np.arange(n), np.diff(block.offsets))
    codes = block.codes.astype(np.uint32)
    bins = np.zeros(n * BUCKETS)
    if len(codes) > 2:
        runs = (codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(32 - 11)
        own = text[:-2] == text[2:]
        bins += np.bincount((text[:-2] * BUCKETS + runs)[own], minlength=n * BUCKETS)
    counts = np.sqrt(bins.reshape(n, BUCKETS) / np.maximum(np.diff(block.offsets), 1)[:, None])
    word, owner = block.hashes(), block.texts()
    for back in (1, 2):
        echo = owner[back:][(word[back:] == word[:-back]) & (owner[back:] == owner[:-back])]
        at = int(mix(np.array([back], np.uint64), 12)[0] % np.uint64(BUCKETS))
        counts[:, at] += np.sqrt(np.bincount(echo, minlength=n) / np.maximum(block.counts, 1))
    return counts.astype(np.float32)


@dataclass
class OrdinalModel:
    """``grades`` in rising order, shared ``weights`` and the threshold below each grade but the lowest."""

    grades: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, rating: np.ndarray, penalty: float = 1e-5) -> OrdinalModel:
        """Maximum likelihood with a small penalty on the weights."""
        grades, level = np.unique(rating, return_inverse=True)
        width, gaps = x.shape[1], max(len(grades) - 2, 0)
        if len(grades) < 2:
            return cls(grades, np.zeros(width, np.float32), np.zeros(0))

        def cuts_of(p: np.ndarray) -> np.ndarray:
            return p[width] + np.append(0, np.cumsum(np.exp(p[width + 1:])))

        def gradient(p: np.ndarray) -> np.ndarray:
            cuts, score = cuts_of(p), x @ p[:width].astype(x.dtype)
            above = sigmoid(np.append(cuts, np.inf)[level] - score)
            below = sigmoid(np.append(-np.inf, cuts)[level] - score)
            likely = np.maximum(above - below, 1e-9)
            up, down = above * (1 - above) / likely / len(x), below * (1 - below) / likely / len(x)
            by_cut = (np.bincount(level, down, len(grades))[1:] - np.bincount(level, up, len(grades))[:-1])
            later = np.cumsum(by_cut[::-1])[::-1]
            return np.concatenate([(up - down).astype(x.dtype) @ x + penalty * p[:width], later[:1],
                                   later[1:] * np.exp(p[width + 1:])])

        found = descend(np.zeros(width + 1 + gaps), gradient)
        return cls(grades, found[:width].astype(np.float32), cuts_of(found))

    def at_least(self, x: np.ndarray) -> np.ndarray:
        """The probability of each grade or a better one, for each row."""
        return np.column_stack([np.ones(len(x)), sigmoid((x @ self.weights)[:, None] - self.cuts[None, :])])


def classify_quality(documents: DataFrame, ratings: DataFrame, good: int = 1, key: str = "doc_id",
                     text: str = "text", rating: str = "quality", sample_rows: int = 6000) -> DataFrame:
    """``documents`` with ``expected_grade``, ``p_good`` and ``accepted``.

    Learns from at most ``sample_rows`` rated documents; grades are integers,
    ``p_good`` is the probability of a grade of ``good`` or more, and half of it
    is enough to be accepted.  Null or empty texts are scored as texts without
    any piece.  With no ratings, or one grade only, every document gets that
    grade (none: null) and is accepted unless the grade is below ``good``.
    Columns named like the new ones are replaced.
    """
    documents = documents.drop("expected_grade", "p_good", "accepted")
    rated = sample_ids(ratings.where(F.col(rating).isNotNull())
                       .select(key, F.col(rating).cast("int").alias("_rating")), sample_rows, key)
    source = join_sample(documents.select(key, text), rated, key).select(key, "_rating", text)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, block in text_blocks(batch.column(2), lower=False, rows=_ROWS):
                rows = [x.astype(np.float16).tobytes() for x in text_features(block)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(rows)), batch.column(1).slice(low, len(rows)), pa.array(rows, pa.binary())],
                    names=[key, "_rating", "x"])

    schema = wider(source.drop(text).schema, x="binary")
    sample = source.mapInArrow(features, schema).dropDuplicates([key]).orderBy(key).select("_rating", "x").collect()
    x = np.frombuffer(b"".join(r[1] for r in sample), np.float16).reshape(len(sample), BUCKETS).astype(np.float32)
    model = OrdinalModel.fit(x, np.array([r[0] for r in sample], np.int64))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index(text)
    wanted = int(np.searchsorted(model.grades, good))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            tails = [np.zeros((0, max(len(m.grades), 1)))]
            tails += [m.at_least(text_features(b)) for _, b in text_blocks(batch.column(at), lower=False, rows=_ROWS)]
            tail = np.concatenate(tails)
            steps = np.diff(m.grades, prepend=0)
            p = tail[:, wanted] if wanted < len(m.grades) else np.full(len(tail), 0.0 if len(m.grades) else 1.0)
            grade = pa.array(tail @ steps) if len(steps) else pa.nulls(len(tail), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, grade, pa.array(p), pa.array(p >= 0.5)],
                                             names=[*batch.schema.names, "expected_grade", "p_good", "accepted"])

    return documents.mapInArrow(judge, wider(documents.schema, expected_grade="double", p_good="double", accepted="boolean"))
