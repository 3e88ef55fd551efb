"""Language-model scores from a log-frequency Bloom filter.

The counts of all words and word pairs of the training texts are stored as
logarithmic levels: an n-gram at level 5 is put into a Bloom filter five times,
as (n-gram, 1) to (n-gram, 5).  A count is read back by asking for one level
after another until the filter says no.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studgrid.llm.store import stored, unused, wider
from studgrid.llm.words import TextBlock, mix, text_blocks

GROWTH = 1.5
BITS_PER_ENTRY = 16
_END = np.uint64(0x9D8F0B3C5A7E1246)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_FLOORS = np.array([1, *(int(np.ceil(GROWTH**q)) for q in range(1, 100))], float)
# The least and the greatest count of each level; level 0 is a count of 0.
LEAST = np.concatenate([[0.0], _FLOORS[:-1]])
MOST = np.concatenate([[0.0], np.maximum(_FLOORS[1:] - 1, _FLOORS[:-1])])


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_FLOORS, counts, "right")


def _entry(keys: np.ndarray, level: int, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit cell of an entry and its five bits there."""
    h = mix(keys, 13 + level)
    bits = np.zeros(len(h), np.uint64)
    for shift in (0, 6, 12, 18, 24):
        bits |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
    return ((h >> np.uint64(32)) * size) >> np.uint64(32), bits


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and word-pair keys of all texts, each text closed by an end that also precedes it; tokens by text."""
    word = np.full(len(block.starts) + len(block), _END)
    word[np.arange(len(block.starts)) + block.texts()] = block.hashes()
    before = np.append(_END, word[:-1])
    return word, mix(before * _PAIR + word, 14), block.counts + 1


def _keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """The word keys, the word-pair keys and the numbers of tokens of some texts."""
    return tuple(map(np.concatenate, zip(*(_tokens(block) for _, block in text_blocks(texts)), strict=True)))


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the sum of each one's counts, and the place of each given key among them."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64), at


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys as all their first bytes, then all second ones and so on, which compresses better."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def log_frequency_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The cells of a Bloom filter that holds every key once for each of its levels."""
    cells = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
    for q in range(1, int(levels.max(initial=0)) + 1):
        at, bits = _entry(keys[levels >= q], q, np.uint64(len(cells)))
        np.bitwise_or.at(cells, at.astype(np.int64), bits)
    return cells


def read_levels(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level up to which the filter holds each key."""
    level, left, q = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
    while len(left) and q < len(LEAST) - 1:
        q += 1
        at, bits = _entry(keys[left], q, np.uint64(len(cells)))
        left = left[cells[at.astype(np.int64)] & bits == bits]
        level[left] = q
    return level


def text_segments(documents: DataFrame, training: Column, text: str, size: int) -> DataFrame:
    """``(segment, rows, trained)``: neighbouring documents with about ``size`` bytes of text packed into one row.

    ``rows`` is an Arrow stream of the documents, to which a last column adds
    whether each is one to learn from; ``trained`` counts those.
    """
    at = documents.columns.index(text)
    marked = documents.withColumn(unused(documents.columns, "_training"), F.coalesce(training, F.lit(False)))

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table, sink = pa.Table.from_batches(held), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        trained = int(table.column(table.num_columns - 1).to_numpy().sum())
        return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()]), pa.array([trained])], names=["rows", "trained"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], size
        for batch in batches:
            length = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(length) // size, prepend=-1))
            for low, high in zip(cuts, np.append(cuts[1:], len(length)), strict=True):
                held.append(batch.slice(low, high - low))
                room -= int(length[low:high].sum())
                if room <= 0:
                    yield packed(held)
                    held, room = [], size
        if held:
            yield packed(held)

    # Rows are large, so the writer has to look at its buffers after each of them.
    return stored(marked.mapInArrow(pack, "rows binary, trained long").withColumn("segment", F.monotonically_increasing_id()),
                  "segments", {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"})


def segment_levels(segments: DataFrame, text: int, slices: int) -> DataFrame:
    """What the model knows of each segment's distinct words and word pairs, by slices of the key range.

    Every segment sends its sorted distinct keys, with their counts in training
    texts, to the slices they belong to.  A slice sums the counts, builds its
    filter and answers all segments from it: exact counts and levels of words,
    and levels of pairs, in the order of the keys.  So the model is never in one
    place, and a frequent n-gram takes one entry for each segment.  The first
    row of a slice also has its totals.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, raw in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                table = pa.ipc.open_stream(raw.as_buffer()).read_all()
                *both, tokens = _keys(table.column(text))
                learned = np.repeat(table.column(table.num_columns - 1).to_numpy(), tokens)
                columns = [np.arange(slices), np.full(slices, segment)]
                for keys in both:
                    keys, counts, _ = _counted(keys, learned)
                    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32), np.arange(slices + 1))
                    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                    columns += [[_planes(keys[a:b]) for a, b in spans], [counts[a:b].astype(np.uint32).tobytes() for a, b in spans]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["slice", "segment", "words", "word_counts", "pairs", "pair_counts"])

    def answer(asked: pa.Table) -> pa.Table:
        out, entries, sizes = {"segment": asked["segment"]}, [], []
        for keys, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
            parts = [_from_planes(raw) for raw in asked[keys].to_pylist()]
            sizes.append(np.cumsum([len(part) for part in parts])[:-1])
            entries.append(_counted(np.concatenate(parts), np.frombuffer(b"".join(asked[counts].to_pylist()), np.uint32)))
        (words, counts, at), (pairs, pair_counts, pair_at) = entries
        cells = log_frequency_filter(np.concatenate([words, pairs]), levels_of(np.concatenate([counts, pair_counts])))
        split = lambda values, cuts: [part.tobytes() for part in np.split(values, cuts)]
        out |= {"counts": split(counts[at], sizes[0]), "words": split(read_levels(cells, words)[at], sizes[0]),
                "pairs": split(read_levels(cells, pairs)[pair_at], sizes[1])}
        for name, total in (("tokens", counts.sum()), ("n_words", (counts > 0).sum()), ("once", (counts == 1).sum()), ("twice", (counts == 2).sum())):
            out[name] = np.append(total, np.zeros(len(asked) - 1, np.int64))
        return pa.table({"slice": asked["slice"]} | out)

    asked = segments.select("segment", "rows").mapInArrow(
        ask, "slice long, segment long, words binary, word_counts binary, pairs binary, pair_counts binary")
    return stored(asked.groupBy("slice").applyInArrow(
        answer, "slice long, segment long, counts binary, words binary, pairs binary, tokens long, n_words long, once long, twice long"), "levels")


def _log_probabilities(words: np.ndarray, pairs: np.ndarray, before: np.ndarray, totals: dict, trust: float) -> np.ndarray:
    """log10 of each token's probability, from the levels of the word, of the pair and of the word before.

    Words and pairs take the least count of their level and the word before the
    greatest, so the probabilities of all words after it never add up to more than 1.
    """
    n, discount = max(totals["tokens"], 1), totals["discount"]
    unseen = discount * totals["n_words"] / n if totals["n_words"] else 0.5
    alone = np.where(words > 0, (LEAST[words] - discount) / n, unseen)
    return np.log10((LEAST[pairs] + trust * alone) / (MOST[before] + trust))


def score_texts(documents: DataFrame, training: Column, text: str = "text", trust: float = 100.0,
                segment_bytes: int = 5 << 20) -> DataFrame:
    """``documents`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Learns from the rows where ``training`` holds.  Tokens are the words between
    white space (A-Z as a-z) and one end for each text, so a null or empty text
    has one token.  ``base_score`` is the log10 probability under exact word
    counts with 0.1 added to each; ``score`` is that of the model: word-pair
    counts smoothed by ``trust`` parts of the discounted word counts, where all
    unseen words share what the discount frees.

    The texts are packed into segments of about ``segment_bytes``, which ask the
    model for their distinct n-grams, so the work and the files grow no faster
    than the text.  With no training rows every token is unseen.  Columns named
    like the new ones are replaced.
    """
    documents = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    at = documents.columns.index(text)
    segments = text_segments(documents, training, text, segment_bytes)
    size = segments.agg(F.count("*").alias("n"), F.coalesce(F.sum("trained"), F.lit(0)).alias("trained")).first()
    # A slice holds the keys of about ten segments at most.
    slices = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size["n"] // 10)
    levels = segment_levels(segments, at, slices)
    totals = levels.agg(*(F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in ("n_words", "tokens", "once", "twice"))).first().asDict()
    totals["discount"] = min(0.95, max(0.05, totals["once"] / max(totals["once"] + 2 * totals["twice"], 1)))
    end = int(levels_of(np.array([size["trained"]]))[0])
    base = 0.1 / (totals["tokens"] + 0.1 * (totals["n_words"] + 1)) if totals["tokens"] else 1.0
    schema = wider(documents.schema, n_tokens="long", n_known="long", train_tokens="long", base_score="double", score="double")

    def score(segment: pa.Table, known: pa.Table) -> pa.Table:
        rows = pa.ipc.open_stream(segment["rows"][0].as_buffer()).read_all()
        word, pair, tokens = _keys(rows.column(at))
        known = known.sort_by("slice")
        read = lambda name, kind: np.frombuffer(b"".join(known[name].to_pylist()), kind)
        of, pair_of = (np.unique(keys, return_inverse=True)[1] for keys in (word, pair))
        counts, words, pairs = read("counts", np.int64), read("words", np.uint8)[of], read("pairs", np.uint8)[pair_of]
        begin = np.concatenate([[0], np.cumsum(tokens)[:-1]])
        history = np.append(end, words[:-1])
        history[begin] = end
        columns = [tokens, np.add.reduceat((counts > 0).astype(np.int64)[of], begin), np.full(len(tokens), totals["tokens"]),
                   np.add.reduceat(np.log10((counts + 0.1) / 0.1)[of], begin) + tokens * np.log10(base),
                   np.add.reduceat(_log_probabilities(words, pairs, history, totals, trust), begin)]
        return pa.table([*rows.columns[:-1], *map(pa.array, columns)], names=schema.fieldNames())

    return segments.select("segment", "rows").groupBy("segment").cogroup(
        levels.select("segment", "slice", "counts", "words", "pairs").groupBy("segment")).applyInArrow(score, schema)
