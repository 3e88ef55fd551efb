"""Hard negatives: for an anchor and a row like it, the closest rows of other labels that are clearly less alike.

Every anchor is scored against every row, exactly and without multiplying.
The components of an anchor are cut into groups of eight, and the sums of all
256 subsets of a group are written down once.  A row's components are cut into
bit planes; the eight bits of one plane and group say which subset counts, so
a score is a sum of looked-up values, shifted by their plane.

Anchors and rows meet in tiles of bounded size, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studgrid.llm.pairs import whole_groups
from studgrid.llm.store import stored
from studgrid.llm.vectors import matrix, whole_vectors

ROWS = 4096
ANCHORS = 512
_STEP = 64


def _smallest(bound: int) -> type:
    return np.int16 if bound < 2**15 else np.int32 if bound < 2**31 else np.int64


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of every eight components: group, subset, anchor."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), _smallest(np.abs(anchors).sum(1).max(initial=0)))
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The bits of all components, lowest first, eight components to a byte: plane, row, group.  The last plane is the sign."""
    planes = int(np.maximum(rows, ~rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(planes)])


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (columns) with all rows."""
    spare = -anchors.shape[1] % 8
    anchors, rows = (np.pad(m, ((0, 0), (0, spare))) for m in (anchors, rows))
    sums, planes = subset_sums(anchors), bit_planes(rows)
    bound = int(np.abs(anchors).sum(1).max(initial=0)) << len(planes)
    total = np.zeros((len(rows), len(anchors)), np.int64 if bound >= 2**31 else np.int32)
    for low in range(0, len(rows), _STEP):
        part = total[low:low + _STEP]
        for plane in range(len(planes) - 1, -1, -1):
            found = np.zeros(part.shape, sums.dtype)
            for group, chosen in enumerate(planes[plane, low:low + _STEP].T):
                found += sums[group].take(chosen, axis=0)
            part += part
            part += found if plane < len(planes) - 1 else -found
    return total


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return at[np.lexsort((ids[at], -scores[at].astype(np.int64)))[:n]]


def _tiles(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int) -> DataFrame:
    """Anchors and rows of each tile together: ``tile, anchor, id, label, parts, limits``."""
    across, down = max(1, -(-n_anchors // ANCHORS)), max(1, -(-n_rows // ROWS))

    def spread(frame: DataFrame, anchor: bool, blocks: int, others: int) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.lit(blocks))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return frame.select("*", own.alias("own"), other.alias("other")).select(
            (F.col("own") * down + F.col("other") if anchor else F.col("other") * down + F.col("own")).alias("tile"),
            F.lit(anchor).alias("anchor"), "id", "label", "parts", "limits")

    both = spread(anchors, True, across, down).unionByName(spread(rows, False, down, across))
    slices = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return both.repartition(slices, "tile").sortWithinPartitions("tile")


def _sides(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    """The tile's anchors and rows, and their vectors."""
    vectors, anchor = matrix(tile.column("parts")), tile.column("anchor").to_numpy()
    return tile.filter(pa.array(anchor)), tile.filter(pa.array(~anchor)), vectors[anchor], vectors[~anchor]


def _found(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows, strict=True)], names=names)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is a condition on ``rows``.  A score is the inner product of
    two vectors whose components are floor(scale * x); the higher comes first,
    then the smaller id.  An anchor's positives are its first ``positives``
    other rows of the same label.  Each gets the first ``negatives`` rows of
    other labels that score between ``low`` and ``high`` percent of it.

    Keys and labels are integers.  Rows without a key, a label or a usable
    vector (see ``whole_vectors``) take no part.  Rows that repeat a key count
    as one: the one with the smallest label, then vector.  A shorter vector
    counts as if filled up with zeros.
    """
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector).alias("vector"))
    usable = named.where("id IS NOT NULL AND label IS NOT NULL")
    vectors = stored(
        whole_vectors(usable, "vector", scale)
        .groupBy("id").agg(F.min(F.struct("label", "parts", "anchor")).alias("row")).select("id", "row.*")
        .withColumn("limits", F.lit(None).cast("array<bigint>")), "vectors")
    chosen = vectors.where("anchor")
    n_anchors, n_rows = chosen.count(), vectors.count()

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_groups(batches):
            one, other, own, theirs = _sides(tile)
            names, ids, labels, groups = (t.column(c).to_numpy() for t, c in (
                (one, "id"), (other, "id"), (other, "label"), (one, "label")))
            for group in np.unique(groups):
                mine, same = np.flatnonzero(groups == group), np.flatnonzero(labels == group)
                scores = exact_scores(own[mine], theirs[same]).T
                found = []
                for name, score in zip(names[mine], scores, strict=True):
                    apart = ids[same] != name
                    score, near = score[apart], ids[same][apart]
                    best = _first(score, near, positives)
                    found.append((np.full(len(best), name), near[best], score[best]))
                yield _found(found, ["anchor_id", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    like = stored(
        _tiles(chosen, vectors, n_anchors, n_rows)
        .mapInArrow(alike, "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")

    def unlike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_groups(batches):
            one, other, own, theirs = _sides(tile)
            ids, labels = other.column("id").to_numpy(), other.column("label").to_numpy()
            scores = np.ascontiguousarray(exact_scores(own, theirs).T)
            found = [(np.zeros(0, np.int64),) * 4]
            for name, group, limits, score in zip(*(one.column(c).to_pylist() for c in ("id", "label", "limits")), scores, strict=True):
                for limit in limits:
                    least, most = -(-low * limit // 100), high * limit // 100
                    at = np.flatnonzero((score >= least) & (score <= most) & (labels != group))
                    at = at[_first(score[at], ids[at], negatives)]
                    found.append((np.full(len(at), name), np.full(len(at), limit), ids[at], score[at]))
            yield _found(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    limits = like.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("limits"))
    rank = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    unlike_rows = (
        _tiles(chosen.drop("limits").join(limits, "id"), vectors, n_anchors, n_rows)
        .mapInArrow(unlike, "anchor_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= negatives)
    )
    return unlike_rows.join(like, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
