"""Pairs of documents: finding those that share keys, and comparing their whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studgrid.llm.words import TextBlock, mix, text_blocks

MEMBERS = 200


def _bucket_pairs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of each bucket's members with its first and with the one before; the buckets' first entries.

    Buckets with an even key are in the order of ids, so that a group's members
    agree on a leader; those with an odd key have an order of their own, so that
    a member meets many others of a large group.
    """
    order = np.lexsort((np.where(keys & np.uint64(1), mix(keys + ids.astype(np.uint64), 8), ids.astype(np.uint64)), keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    inner = np.flatnonzero(~new)
    pairs = np.concatenate([np.stack([ids[inner], ids[first[inner]]], 1), np.stack([ids[inner], ids[inner - 1]], 1)])
    return pairs[pairs[:, 0] != pairs[:, 1]], keys[new], ids[new]


def _counted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(pairs):
        return pairs.reshape(0, 2), np.zeros(0, np.int64)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(1)))
    return pairs[new], np.diff(np.append(new, len(pairs)))


def bucket_pairs(rows: DataFrame, keys_of: Callable) -> DataFrame:
    """``(member, leader, shared)``: ids that share buckets, each with few others, however large the bucket.

    ``rows`` has an integer id and the column that ``keys_of`` turns into
    buckets: it yields, for some rows at a time, their number and the row and
    key of each entry.

    A task first pairs the rows it holds and passes on one entry for each
    bucket, so a bucket that a large group shares reaches the shuffle with one
    row for each task.
    """
    slices = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.bool_())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, low = batch.column(0).to_numpy(zero_copy_only=False), 0
            for n, row, keys in keys_of(batch.column(1)):
                pairs, keys, least = _bucket_pairs(keys, every[low:low + n][row])
                low += n
                if not len(keys):
                    continue
                part = (keys >> np.uint64(33)).astype(np.int64) % slices
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(slices + 1))
                out = [(s, keys[own].tobytes(), least[own].tobytes(), False)
                       for s in range(slices) if len(own := order[cuts[s]:cuts[s + 1]])]
                pairs, shared = _counted(pairs)
                out.append((int(keys[-1] >> np.uint64(7)) % slices, shared.tobytes(), pairs.tobytes(), True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                    names=["slice", "keys", "ids", "paired"])

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()

        def joined(name: str, kind: type, paired: bool) -> np.ndarray:
            return np.frombuffer(b"".join(r[name] for r in rows if r["paired"] == paired), kind)

        pairs, shared = _counted(_bucket_pairs(joined("keys", np.uint64, False), joined("ids", np.int64, False))[0])
        pairs = np.concatenate([joined("ids", np.int64, True).reshape(-1, 2), pairs])
        shared = np.concatenate([joined("keys", np.int64, True), shared])
        return pa.table({"member": pairs[:, 0], "leader": pairs[:, 1], "shared": shared})

    named = rows.select(F.col(rows.columns[0]).cast("long"), rows.columns[1])
    return (
        named.mapInArrow(spread, "slice int, keys binary, ids binary, paired boolean")
        .groupBy("slice").applyInArrow(gather, "member long, leader long, shared long")
        .groupBy("member", "leader").agg(F.sum("shared").alias("shared"))
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, by which they are sorted."""
    held, last = [], None
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.append(np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))
        for low, high in zip(cuts, np.append(cuts[1:], len(values)), strict=True):
            if held and values[low] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = values[low]
    if held:
        yield pa.Table.from_batches(held)


def complete_groups(batches: Iterator[pa.RecordBatch], least: int = 2**14) -> Iterator[pa.Table]:
    """Tables of many rows that never part equal values of the first column, by which the rows are sorted."""
    held, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        values = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(values, values[-1]))
        if n >= least and (cut or held[:-1] and held[-2].column(0)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]).combine_chunks()
            held, n = [batch.slice(cut)], batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def only_likely(documents: DataFrame, ids: DataFrame, most_cells: int = 2**19) -> DataFrame:
    """Documents whose ``_id`` is in ``ids``, and a few others: what a join by id needs, without shuffling the rest.

    The ids' hashes are marked in a table of at most ``most_cells`` numbers of
    64 bits, which is broadcast.  With very many ids it lets more others pass.
    """
    cells = 1 << min(most_cells.bit_length() - 1, max(10, (ids.count() // 8).bit_length()))
    place = F.pmod(F.xxhash64("_id"), F.lit(cells * 64))
    marks = ids.select(place.alias("at")).groupBy(F.shiftright("at", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(cells, np.int64)
    table[marks["cell"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(shared.value[at >> 6] >> (at & 63) & 1 == 1))

    marked = documents.withColumn("_at", place)
    return marked.mapInArrow(sift, marked.schema).drop("_at")


def compare_texts(documents: DataFrame, pairs: DataFrame, describe: Callable[[TextBlock], list[np.ndarray]],
                  compare: Callable[[np.ndarray, np.ndarray], list[tuple]], schema: StructType,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(member, leader, ...)``: what ``compare`` finds in the two texts of each pair.

    ``pairs`` has the integer ids ``member`` and ``leader``.  Every leader's text meets
    its members' texts in one place; a leader of many is copied for each few
    hundred of them, so no task gets a whole large group.  ``describe`` turns a
    block of texts into one array each.
    """
    sizes = pairs.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("_parts"))
    members = pairs.join(sizes, "leader").select(
        F.col("member").alias("_id"), "leader", F.pmod(F.xxhash64("member"), "_parts").cast("int").alias("_part"))
    leaders = sizes.select(F.col("leader").alias("_id"), "leader",
                           F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    wanted = members.withColumn("_role", F.lit(1)).unionByName(leaders.withColumn("_role", F.lit(0)))
    named = documents.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    together = (
        only_likely(named, pairs.select(F.col("member").alias("_id")).union(pairs.select("leader")))
        .join(wanted, "_id")
        .select("leader", "_part", "_role", "_id", "_text")
        .repartition("leader", "_part").sortWithinPartitions("leader", "_part", "_role", "_id")
    )
    ids = pairs.select("member", "leader").schema
    full = StructType([*ids.fields, *schema.fields])
    names, arrow_types = full.fieldNames(), to_arrow_schema(full).types

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            groups, roles, members_ = (batch.column(i).to_pylist() for i in (0, 2, 3))
            found = []
            for low, block in text_blocks(batch.column(4)):
                for i, described in enumerate(describe(block), low):
                    if not roles[i]:
                        leader, own = groups[i], described
                    elif groups[i] == leader:
                        found += [(members_[i], leader, *row) for row in compare(own, described)]
            columns = list(zip(*found, strict=True)) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, arrow_types, strict=True)], names=names)

    return together.mapInArrow(work, full)
