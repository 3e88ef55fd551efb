"""Substring deduplication by chaining shared word runs.

Documents that share sampled runs of eight words are paired.  For each pair
the runs of five words found in both texts become anchors.  Anchors in the
same order on both sides are chained, a chain paying for the words it skips,
and the gaps of the best chains are aligned.  What remains are passages that
repeat with small changes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from studgrid.llm.pairs import bucket_pairs, compare_texts
from studgrid.llm.store import stored
from studgrid.llm.words import TextBlock, mix, text_blocks, windows

SEED = 8
EVERY = 8
ANCHOR = 5
SKIPPED = 0.2
MEETINGS = 2**20
SPANS = ["start", "stop", "first_start", "first_stop", "matched"]


def _slid(values: np.ndarray, pick: np.ufunc, edge: int) -> np.ndarray:
    """``pick`` over each value and the next ``EVERY - 1``."""
    out = np.append(values, np.full(EVERY - 1, edge, np.uint64))
    for step in (1, 2, 4):
        out = pick(out[:-step], out[step:])
    return out


def sampled_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of every eight neighbouring word runs, at least the one with the smallest hash, which copies share."""
    for _, block in text_blocks(column):
        value, at = windows(block.hashes(), block.first, SEED)
        low = _slid(value, np.minimum, 2**64 - 1)
        chosen = value == _slid(low[::-1], np.maximum, 0)[::-1]
        row = np.searchsorted(block.first, at[chosen], "right") - 1
        yield len(block), row, value[chosen] & ~np.uint64(1)


class _BestBefore:
    """Fenwick tree: the largest value among the first positions."""

    def __init__(self, n: int):
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (n + 1)

    def put(self, at: int, value: tuple[float, int]) -> None:
        at += 1
        while at < len(self.best):
            if value > self.best[at]:
                self.best[at] = value
            at += at & -at

    def get(self, n: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while n > 0:
            found = max(found, self.best[n])
            n -= n & -n
        return found


def anchors(index: tuple[np.ndarray, np.ndarray], runs: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, start in the first text, words) of all longest stretches whose runs follow each other in both.

    ``index`` holds the first text's runs in order of value and where each
    lies.  A run meets every place that has it.  Places are taken in blocks, so
    memory does not grow with the square of what a text repeats.
    """
    keys, places = index
    low, high = np.searchsorted(keys, runs, "left"), np.searchsorted(keys, runs, "right")
    x = np.flatnonzero(high > low)
    if not len(x):
        return []
    met = high[x] - low[x]
    done, out = np.cumsum(met), np.zeros((0, 3), np.int64)
    cuts = np.unique(np.searchsorted(done, np.arange(0, done[-1], MEETINGS), "right"))
    for part in np.split(np.arange(len(x)), cuts[cuts > 0]):
        n = met[part]
        own = np.repeat(x[part], n)
        first = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[x[part]], n)]
        out = _joined(np.concatenate([out, np.stack([own, first, np.ones_like(own)], 1)]))
    out = out[np.lexsort((out[:, 1], out[:, 0]))]
    return [(i, j, n + ANCHOR - 1) for i, j, n in out.tolist()]


def _joined(found: np.ndarray) -> np.ndarray:
    """Stretches of runs as (start, start in the first text, runs), those that continue another joined to it."""
    found = found[np.lexsort((found[:, 0], found[:, 1] - found[:, 0]))]
    start, first, n = found.T
    head = np.flatnonzero(np.append(True, (np.diff(first - start) != 0) | (start[1:] != start[:-1] + n[:-1])))
    return np.stack([start[head], first[head], np.add.reduceat(n, head)], 1)


def chains(found: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Anchors in rising order on both sides, best chains first; every anchor belongs to one chain at most."""
    ends = sorted(y + n for _, y, n in found)
    tree = _BestBefore(len(ends))
    closing = sorted(range(len(found)), key=lambda i: found[i][0] + found[i][2])
    score, before, closed = [0.0] * len(found), [-1] * len(found), 0
    for i, (x, y, n) in enumerate(found):
        while closed < len(closing) and found[closing[closed]][0] + found[closing[closed]][2] <= x:
            j = closing[closed]
            xe, ye = found[j][0] + found[j][2], found[j][1] + found[j][2]
            tree.put(bisect_left(ends, ye), (score[j] + SKIPPED * (xe + ye), j))
            closed += 1
        best, j = tree.get(bisect_left(ends, y + 1))
        gain = best - SKIPPED * (x + y)
        score[i], before[i] = (n + gain, j) if gain > 0 else (float(n), -1)
    used, out = set(), []
    for i in sorted(range(len(found)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(found[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _aligned(a: np.ndarray, b: np.ndarray) -> int:
    """Most words that two stretches share in order.

    One bit for each word of ``b`` tells whether the best alignment so far
    leaves it free, so a word of ``a`` takes one addition.
    """
    every = free = (1 << len(b)) - 1
    for word in a:
        equal = free & int.from_bytes(np.packbits(b == word, bitorder="little").tobytes(), "little")
        free = (free + equal | free - equal) & every
    return len(b) - free.bit_count()


def passages(first: np.ndarray, index: tuple, words: np.ndarray, runs: np.ndarray, least: int) -> list[tuple]:
    """Repeated passages of at least ``least`` words: the span in either text and the words that match.

    A text that repeats itself matches in many ways.  The best come first, and
    one whose words all lie in those before it is left out.
    """
    out, covered = [], np.zeros(len(words), bool)
    for chain in chains(anchors(index, runs)):
        start, first_start, _ = chain[0]
        stop, first_stop = chain[-1][0] + chain[-1][2], chain[-1][1] + chain[-1][2]
        if stop - start < least or covered[start:stop].all():
            continue
        covered[start:stop] = True
        matched = sum(n for _, _, n in chain)
        for (x, y, n), (x2, y2, _) in zip(chain[:-1], chain[1:], strict=True):
            matched += _aligned(words[x + n:x2], first[y + n:y2])
        out.append((start, stop, first_start, first_stop, matched))
    return out


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = 40) -> DataFrame:
    """``(key, first_id, start, stop, first_start, first_stop, matched)``: passages that an earlier document has too.

    Spans count words (between white space, A-Z as a-z) from 0; ``matched`` of
    them are equal in order.  Earlier means a smaller integer id or, in a large
    group, a neighbour in it.  Equal texts are compared once: each copy has a
    row that spans it whole and names the smallest id with that text, whose rows
    hold for the copies too.  Texts under ``least`` words, null and empty ones
    and rows without an id have no passages.
    """
    source = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, counts = [], []
            for _, block in text_blocks(batch.column(1)):
                value = mix(block.hashes() + np.arange(len(block.starts), dtype=np.uint64)
                            - np.repeat(block.first[:-1], block.counts).astype(np.uint64), 21)
                total = np.append(np.uint64(0), np.cumsum(value, dtype=np.uint64))
                other = np.append(np.uint64(0), np.cumsum(mix(value), dtype=np.uint64))
                pair = np.stack([total[block.first[1:]] - total[block.first[:-1]],
                                 other[block.first[1:]] - other[block.first[:-1]]], 1)
                marks += [p.tobytes() for p in pair]
                counts.append(block.counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.binary()), pa.array(np.concatenate(counts or [np.zeros(0, int)]))],
                names=["id", "mark", "n_words"])

    marked = stored(source.mapInArrow(digest, "id long, mark binary, n_words long").where(F.col("n_words") >= least), "marks")
    firsts = marked.groupBy("mark").agg(F.min("id").alias("first_id"))
    copies = (
        marked.join(firsts, "mark").where("id <> first_id")
        .select("id", "first_id", *(v.cast("int").alias(n) for n, v in zip(
            SPANS, (F.lit(0), F.col("n_words"), F.lit(0), F.col("n_words"), F.col("n_words")), strict=True)))
        .distinct()
    )
    first = marked.join(firsts, "mark").select("id", "first_id").distinct()
    pairs = stored(
        bucket_pairs(source, sampled_runs).where("shared > 1")
        .join(first.toDF("member", "_member"), "member").join(first.toDF("leader", "_leader"), "leader")
        .where("_member <> _leader")
        .select(F.greatest("_member", "_leader").alias("member"), F.least("_member", "_leader").alias("leader")).distinct(), "seeds")
    held: list = [None, None]

    def compare(first: np.ndarray, own: np.ndarray) -> list[tuple]:
        bounds = lambda words: np.array([0, len(words)])
        if held[0] is not first:
            runs, at = windows(first, bounds(first), ANCHOR)
            order = np.argsort(runs, kind="stable")
            held[:] = first, (runs[order], at[order])
        return passages(first, held[1], own, windows(own, bounds(own), ANCHOR)[0], least)

    def describe(block: TextBlock) -> list[np.ndarray]:
        return np.split(block.hashes(), block.first[1:-1])

    schema = StructType()
    for name in SPANS:
        schema = schema.add(name, IntegerType())
    found = compare_texts(documents, pairs, describe, compare, schema, key, text)
    return found.select(F.col("member").alias("id"), F.col("leader").alias("first_id"), *SPANS).distinct().unionByName(
        copies).withColumnRenamed("id", key)
