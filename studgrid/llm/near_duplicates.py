"""Near-duplicate documents: families by MinHash, links by comparing full sets.

Two documents are linked if their sets of five-word runs overlap by 75 % or
more.  Documents whose MinHash values agree in one of ``KEYS`` places meet in a
bucket.  There their other MinHash values tell which may be linked, and chains
of those make up a family.  Within a family the full sets are compared.

Both steps look for what chains connect, not for every pair: a document is
compared only with those that no chain has reached yet, so a family whose
members are much alike takes few rounds over it.  Large buckets and families
are cut into blocks, and each two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studgrid.llm.pairs import complete_groups, only_likely
from studgrid.llm.store import stored, wider
from studgrid.llm.words import TextBlock, mix, shingles, text_blocks
from studgrid.operators.graph import connected_components

KEYS = 16
BUCKET_BLOCK = 2**14
FAMILY_BLOCK = 2**19
_FUNCTIONS = 48
_FACTORS = np.random.default_rng(11).integers(1, 2**62, _FUNCTIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of all distinct word runs by text, and where each text's begin."""
    text, value = shingles(block.hashes(), block.first, size)
    return mix(value), np.searchsorted(text, np.arange(len(block) + 1))


def _sketch(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set size, a 128-bit digest of the set and the MinHash values of each text."""
    value, first = _sets(block, size)
    counts = np.diff(first)
    some = np.flatnonzero(counts)
    digest = np.zeros((len(block), 2), np.uint64)
    lows = np.zeros((len(block), _FUNCTIONS), np.uint32)
    if len(some):
        at = first[some]
        digest[some, 0] = np.add.reduceat(value, at)
        digest[some, 1] = np.add.reduceat(mix(value, 3), at)
        for j, factor in enumerate(_FACTORS):
            lows[some, j] = np.minimum.reduceat(((value * factor) >> np.uint64(32)).astype(np.uint32), at)
    return counts, digest, lows


def sketch_documents(documents: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``(id, n_shingles, digest, lows)``; the digest is null for a text without words."""
    source = documents.select(F.col(key).alias("id"), F.col(text).alias("_text"))
    schema = wider(source.select("id").schema, n_shingles="long", digest="binary", lows="binary")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, lows = [], [], []
            for _, block in text_blocks(batch.column(1)):
                n, digest, low = _sketch(block, size)
                counts += n.tolist()
                digests += [d.tobytes() if c else None for d, c in zip(digest, n, strict=True)]
                lows += [x.tobytes() for x in low]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(lows, pa.binary())], names=schema.fieldNames())

    return source.mapInArrow(work, schema)


def _least_equal(percent: int) -> int:
    """A pair at the threshold has fewer equal MinHash values than this at most once in 100,000 times."""
    p, below = percent / 100, 0.0
    for k in range(_FUNCTIONS + 1):
        below += comb(_FUNCTIONS, k) * p**k * (1 - p) ** (_FUNCTIONS - k)
        if below > 1e-5:
            return k
    return _FUNCTIONS


def chains(n: int, take: Callable[[np.ndarray], tuple], near: Callable[[int, tuple], np.ndarray]) -> list[tuple[int, int]]:
    """Near pairs of ``n`` items, enough to connect all that chains of such pairs connect.

    ``near`` tells which of the items that ``take`` prepared are near to one.
    Items that are connected already leave the comparison.
    """
    found, held = [], np.arange(n)
    apart, data = np.ones(n, bool), take(held)
    for seed in range(n):
        todo = [seed] if apart[seed] else []
        apart[seed] = False
        while todo:
            one = todo.pop()
            if 2 * apart.sum() <= len(held):
                held = np.flatnonzero(apart)
                data = take(held)
            if not len(held):
                return found
            new = held[near(one, data) & apart[held]]
            apart[new] = False
            found += [(one, other) for other in new.tolist()]
            todo += new.tolist()
    return found


def _near_sketches(lows: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Chains of rows with ``least`` equal values or more."""
    return chains(len(lows), lambda rows: lows[rows].T.copy(),
                  lambda one, held: (held == lows[one][:, None]).sum(0, dtype=np.uint8) >= least)


def _near_sets(value: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Chains of sets that overlap by ``percent`` or more; none is empty."""
    number, counts = np.unique(value, return_inverse=True)[1], np.diff(first)
    marks = np.zeros(len(value), bool)

    def take(rows: np.ndarray) -> tuple:
        ends = np.cumsum(counts[rows])
        at = np.arange(ends[-1] if len(rows) else 0) + np.repeat(first[rows] - ends + counts[rows], counts[rows])
        return number[at], ends - counts[rows], counts[rows]

    def near(one: int, held: tuple) -> np.ndarray:
        own = number[first[one]:first[one + 1]]
        marks[own] = True
        shared = np.add.reduceat(marks[held[0]], held[1], dtype=np.int64)
        marks[own] = False
        return 100 * shared >= percent * (len(own) + held[2] - shared)

    return chains(len(counts), take, near)


def _tiles(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """``rows`` with a ``tile`` for each two blocks of their group, or one for a group of a single block."""
    block = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    others = F.when(F.col("_blocks") > 1, F.array_except(F.sequence(F.lit(0), F.col("_blocks") - 1), F.array("_block"))).otherwise(
        F.array(F.lit(0)))
    return (
        rows.withColumn("_blocks", blocks.cast("int")).withColumn("_block", block).withColumn("_other", F.explode(others))
        .withColumn("tile", F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other")))
    )


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    one, other = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found, strict=True) if found else ((), ())))
    return pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], names=["one", "other"])


def likely_links(sets: DataFrame, percent: int) -> DataFrame:
    """``(one, other)``: chains of ids in ``sets`` that may overlap by ``percent``, judged by their MinHash values."""
    least = _least_equal(percent)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2**12):
                part = batch.slice(low, 2**12)
                lows = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint32).reshape(-1, _FUNCTIONS)
                pairs = lows[:, :2 * KEYS].astype(np.uint64)
                keys = mix(mix(pairs[:, 0::2] << np.uint64(32) | pairs[:, 1::2], 4) + np.arange(KEYS, dtype=np.uint64), 5)
                short = pa.array([x.tobytes() for x in lows.astype(np.uint16)], pa.binary())
                row = pa.array(np.repeat(np.arange(len(lows)), KEYS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), part.column(0).take(row), short.take(row)], names=["key", "id", "lows"])

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches):
            tile, ids = (rows.column(i).to_numpy() for i in (0, 1))
            new = np.append(True, tile[1:] != tile[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            inner = np.flatnonzero(~new)
            some = np.union1d(inner, first[inner])
            lows = np.frombuffer(b"".join(rows.column(2).take(pa.array(some)).to_pylist()), np.uint16).reshape(-1, _FUNCTIONS)
            place = np.searchsorted(some, first[inner])
            near = (lows[np.searchsorted(some, inner)] == lows[place]).sum(1) >= least
            found = [(ids[inner[near]], ids[first[inner[near]]])]
            # Groups of more than two, of which some aren't near to the first.
            for low in np.unique(place[~near]):
                high = np.searchsorted(first[some], first[some[low]], "right")
                if high - low > 2:
                    pairs = np.array(_near_sketches(lows[low:high], least), int).reshape(-1, 2) + low
                    found.append((ids[some[pairs[:, 0]]], ids[some[pairs[:, 1]]]))
            yield _links(found)

    entries = sets.select("id", "lows").mapInArrow(keyed, "key long, id long, lows binary")
    large = entries.groupBy("key").count().where(F.col("count") > BUCKET_BLOCK)
    tiles = _tiles(entries.join(F.broadcast(large), "key", "left"), "key", F.coalesce(F.ceil(F.col("count") / BUCKET_BLOCK), F.lit(1)))
    return tiles.select("tile", "id", "lows").repartition("tile").sortWithinPartitions("tile").mapInArrow(
        sift, "one long, other long").distinct()


def confirmed_links(documents: DataFrame, families: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """``(one, other)``: chains of links within each family, from the full sets of its documents.

    ``families`` has ``id``, ``family`` and ``n_shingles``.
    """
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches):
            values, counts = [np.zeros(0, np.uint64)], []
            for _, block in text_blocks(rows.column(2)):
                value, first = _sets(block, size)
                values.append(value)
                counts.append(np.diff(first))
            value, first = np.concatenate(values), np.append(0, np.cumsum(np.concatenate(counts)))
            tile, ids = (rows.column(i).to_numpy() for i in (0, 1))
            filled, found = np.flatnonzero(np.diff(first)), []
            cuts = np.flatnonzero(np.append(True, tile[filled][1:] != tile[filled][:-1]))
            for own in np.split(filled, cuts[1:]) if len(filled) else ():
                low, high = first[own[0]], first[own[-1] + 1]
                pairs = np.array(_near_sets(value[low:high], np.append(first[own], high) - low, percent), int).reshape(-1, 2)
                found.append((ids[own[pairs[:, 0]]], ids[own[pairs[:, 1]]]))
            yield _links(found)

    sizes = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("_n"))
    tiles = _tiles(families.join(sizes, "family"), "family", F.col("_n")).select("id", "tile")
    named = documents.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    texts = only_likely(named, families.select(F.col("id").alias("_id"))).join(tiles, F.col("_id") == F.col("id"))
    return texts.select("tile", "id", "_text").repartition("tile").sortWithinPartitions("tile").mapInArrow(
        confirm, "one long, other long").distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 75, exhaustive: bool = True) -> DataFrame:
    """``(key, n_shingles, component_id, kept)``: the group of near copies each document belongs to.

    Words lie between white space; A-Z count as a-z.  A text with fewer than
    ``size`` words is one run; one without words (null, empty) links to
    nothing.  ``component_id`` is the smallest id that a chain of links
    reaches, and only the document of that id is ``kept``.  Ids are integers;
    rows that repeat an id are one document, and rows without an id are kept
    and have no group.

    Equal sets are grouped first, so copies cost one comparison.  A link at
    the threshold is missed about once in 100,000 times; more similar pairs
    are missed less often still.  Groups of any size are searched whole;
    ``exhaustive`` is accepted for callers that ask for that, and changes nothing.
    """
    sketches = stored(sketch_documents(documents, key, text, size), "sketches")
    groups = stored(
        sketches.where(F.col("digest").isNotNull() & F.col("id").isNotNull())
        .groupBy("digest").agg(F.min(F.col("id").cast("long")).alias("id"), F.first("lows").alias("lows"),
                               F.max("n_shingles").alias("n_shingles")), "sets")
    likely = stored(likely_links(groups, percent), "likely")
    ends = likely.select(F.explode(F.array("one", "other")).alias("id")).distinct()
    families = stored(
        connected_components(ends, likely, "id", "one", "other").withColumnRenamed("component", "family")
        .join(groups.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles")), "id"), "families")
    links = stored(confirmed_links(documents, families, key, text, size, percent), "links")
    found = connected_components(ends, links, "id", "one", "other")
    named = groups.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (
        sketches.select("id", "n_shingles", "digest").join(named, "digest", "left")
        .groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component").alias("component"))
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )
