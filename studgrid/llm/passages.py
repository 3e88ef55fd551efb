"""Benchmark decontamination by a Wu-Manber search over words.

The benchmark's passages are runs of ten words.  A table tells, for the last
few words before a position, how many words can be skipped because no passage
holds them there.  Where nothing can be skipped, the same words select the few
passages that end so, and these are compared word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.llm.store import wider
from studgrid.llm.words import ALPHANUMERIC, TextBlock, mix, one_text, text_blocks
from studgrid.operators.sizing import cut_lineage

HITS = "array<struct<item:string,start:int,stop:int>>"


class PassageTable:
    """Shift table and buckets of all passages of one length."""

    def __init__(self, size: int, passages: dict[bytes, set[str]]):
        self.size = size
        self.tail = min(3, size)
        self.skip = size - self.tail + 1
        keys = list(passages)
        words = np.stack([one_text(k.decode("utf-8", "surrogatepass"), word=ALPHANUMERIC).hashes() for k in keys])
        room = 1 << int(np.ceil(np.log2(8 * len(keys) * self.skip + 1024)))
        self.mask = np.uint64(room - 1)
        self.shift = np.full(room, self.skip, np.uint8)
        for end in range(self.tail - 1, size):
            at = self._tails(words, end) & self.mask
            np.minimum.at(self.shift, at, np.uint8(size - 1 - end))
        self.buckets: dict[int, dict[bytes, set[str]]] = defaultdict(dict)
        for key, own in zip(keys, self._tails(words, size - 1).tolist(), strict=True):
            self.buckets[own][key] = passages[key]

    def _tails(self, words: np.ndarray, end: int) -> np.ndarray:
        return self._blocks([words[:, end - j] for j in range(self.tail)])

    def _blocks(self, last: list[np.ndarray]) -> np.ndarray:
        total = last[0]
        for word in last[1:]:
            total = total * np.uint64(0x9E3779B97F4A7C15) + word
        return mix(total, 5)

    def search(self, block: TextBlock, hashes: np.ndarray, raw: bytes) -> Iterator[tuple[int, int, set[str]]]:
        """(text, first word, items) of every passage found, in order."""
        n = len(hashes)
        if n < self.size:
            return
        tails = np.zeros(n, np.uint64)
        tails[self.tail - 1:] = self._blocks([hashes[self.tail - 1 - j:n - j] for j in range(self.tail)])
        shifts = self.shift[tails & self.mask].tobytes()
        at = self.size - 1
        while at < n:
            step = shifts[at]
            if step:
                at += step
                continue
            bucket = self.buckets.get(int(tails[at]))
            if bucket:
                begin = at - self.size + 1
                text = int(np.searchsorted(block.first, at, "right")) - 1
                if begin >= block.first[text]:
                    found = bucket.get(b" ".join(
                        raw[s:e] for s, e in zip(block.starts[begin:at + 1], block.ends[begin:at + 1], strict=True)))
                    if found:
                        yield text, begin - int(block.first[text]), found
            at += 1


def passage_tables(items: Iterable[tuple[str, str]], size: int) -> list[PassageTable]:
    """Tables of all runs of ``size`` words of the items; an item with fewer words is one passage."""
    by_size: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        block = one_text(text, word=ALPHANUMERIC)
        raw = block.codes.tobytes()
        words = [raw[s:e] for s, e in zip(block.starts, block.ends, strict=True)]
        own = min(size, len(words))
        for at in range(len(words) - own + 1 if words else 0):
            by_size[own][b" ".join(words[at:at + own])].add(item)
    return [PassageTable(k, dict(v)) for k, v in sorted(by_size.items())]


def _hits(block: TextBlock, tables: list[PassageTable]) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in range(len(block))]
    hashes, raw = block.hashes(), block.codes.tobytes()
    for table in tables:
        open_runs: dict[tuple[int, str], dict] = {}
        for text, begin, items in table.search(block, hashes, raw):
            for item in sorted(items):
                run = open_runs.get((text, item))
                if run and run["stop"] >= begin:
                    run["stop"] = begin + table.size
                else:
                    run = open_runs[text, item] = {"item": item, "start": begin, "stop": begin + table.size}
                    out[text].append(run)
    return out


def _blocks_of(items: DataFrame, most_words: int) -> Iterator[list[tuple[str, str]]]:
    block, words = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        words += len(row[1]) // 4
        if words >= most_words:
            yield block
            block, words = [], 0
    if block:
        yield block


def find_passages(documents: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", size: int = 10, block_words: int = 200_000) -> DataFrame:
    """``documents`` with ``n_words`` and ``hits``, the runs of words that occur in an item.

    A hit names the item (as text) and the words from ``start`` up to ``stop``.
    Items are searched in blocks of about ``block_words`` words, each broadcast
    in turn, so any number of them fits.  Words are runs of ASCII letters (case
    ignored), digits and characters beyond ASCII.  Null or empty texts have no
    words; items without an id or words match nothing; repeated items count once.
    Columns named like the new ones are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_words", "hits")
    known = items.where(F.col(item_key).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_key).cast("string"), F.col(item_text))
    names = documents.columns
    out = documents
    schema = wider(documents.schema, n_words="long", hits=HITS)
    hits_type = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def search_for(tables) -> DataFrame:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits = [], []
                for _, block in text_blocks(batch.column(names.index(text)), word=ALPHANUMERIC):
                    counts.append(block.counts.astype(np.int64))
                    hits += _hits(block, tables.value)
                if "hits" in batch.schema.names:
                    before = batch.column(len(names) + 1).to_pylist()
                    hits = [a + b for a, b in zip(before, hits, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(names)], pa.array(np.concatenate(counts or [np.zeros(0, np.int64)])),
                     pa.array(hits, hits_type)], names=[*names, "n_words", "hits"])

        return out.mapInArrow(work, schema)

    searched = False
    for block in _blocks_of(known, block_words):
        out = cut_lineage(out) if searched else out
        out = search_for(spark.sparkContext.broadcast(passage_tables(block, size)))
        searched = True
    return out if searched else search_for(spark.sparkContext.broadcast([]))


def words_hit(hits: str = "hits") -> F.Column:
    """How many words lie in at least one hit."""
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h["stop"].alias("stop"))))
    zero = F.struct(F.lit(0).alias("reached"), F.lit(0).cast("long").alias("total"))
    total = F.aggregate(spans, zero, lambda a, h: F.struct(
        F.greatest(a["reached"], h["stop"]).alias("reached"),
        (a["total"] + F.greatest(F.lit(0), h["stop"] - F.greatest(a["reached"], h["start"]))).alias("total")),
        lambda a: a["total"])
    return F.when(F.size(hits) > 0, total).otherwise(F.lit(0).cast("long"))
