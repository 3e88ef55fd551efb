"""Quality rules with an isolation forest over their statistics.

Every text is described by the counts that rule filters use.  Two rules
decide alone; for the rest a forest of random splits measures how quickly a
text's statistics can be told apart from those of other texts, and labelled
rows fix how unusual a text may be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.llm.store import stored, wider
from studgrid.llm.words import TextBlock, mix, text_blocks, windows

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?=_{}[]\\/~^@"))
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
WINDOW = 8


def _repeated_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, per text."""
    n = len(block.codes)
    breaks = np.flatnonzero(block.codes == 10) + 1
    begin = np.unique(np.concatenate([block.offsets[:-1], breaks]))
    begin = begin[begin < n]
    if not len(begin):
        return np.zeros(len(block), np.int64)
    after = np.append(begin[1:], n)
    end = after - (block.codes[after - 1] == 10)
    filled = np.searchsorted(block.starts, end) > np.searchsorted(block.starts, begin)
    begin, end = begin[filled], end[filled]
    text = np.searchsorted(block.offsets, begin, "right") - 1
    key = mix(block.spans(begin, end) + text.astype(np.uint64), 1)
    _, one = np.unique(key, return_index=True)
    lines = np.bincount(text, minlength=len(block))
    return lines - np.bincount(text[one], minlength=len(block))


def _repeated_words(block: TextBlock) -> np.ndarray:
    """Words inside runs of eight words that their text holds twice or more, per text."""
    found, at = windows(block.hashes(), block.first, WINDOW)
    text = np.searchsorted(block.first, at, "right") - 1
    key = mix(found + text.astype(np.uint64), 2)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(block.starts) + 1, np.int64)
    cover[at[twice]] += 1
    cover[at[twice] + WINDOW] -= 1
    total = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return np.diff(total[block.first])


def _statistics(block: TextBlock) -> np.ndarray:
    inside = np.zeros(len(block.codes) + 1, np.int8)
    inside[block.starts] += 1
    inside[block.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    return np.stack([
        block.counts,
        block.per_text(inside & ((block.codes & 0xC0) != 0x80)),
        block.per_text(_SYMBOLS[block.codes]),
        _repeated_lines(block),
        _repeated_words(block),
        block.per_text(_UPPER[block.codes]),
        block.per_text(_MARKS[block.codes]),
    ], axis=1).astype(np.int64)


def rule_statistics(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns in ``keep`` and the rule counts of every row's whole text.

    ``n_words`` words between white space and their ``word_chars`` characters,
    ``n_symbols`` of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal
    an earlier line, ``n_repeat_words`` words in runs of eight that the text
    repeats, ``n_upper`` capital letters A-Z, ``n_marks`` marks of code and
    shouting.  A null text counts as an empty one: all zero.
    """
    source = documents.select(*keep, F.col(text).alias("_text"))
    schema = wider(source.drop("_text").schema, **dict.fromkeys(STATISTICS, "long"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            parts = [_statistics(block) for _, block in text_blocks(column, lower=False)]
            counts = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))] + [pa.array(c) for c in counts.T],
                names=[*keep, *STATISTICS])

    return source.mapInArrow(work, schema)


def ratios(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at: symbols, marks and capitals in proportion to the text, in coarse steps.

    Steps let it separate a text that differs in kind, not one that differs by a few characters.
    """
    words, chars, symbols, _, _, upper, marks = np.asarray(counts, float).reshape(-1, len(STATISTICS)).T
    some = np.maximum(words, 1)
    return np.stack([np.floor(4 * np.minimum(symbols / some, 1)), np.floor(4 * np.minimum(marks / some, 1)),
                     np.floor(5 * np.minimum(upper / np.maximum(chars, 1), 1))], axis=1)


def _usual_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search among ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Random binary trees as arrays: tree, node -> split column, split value, first child, depth of a leaf."""

    column: np.ndarray
    value: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    rows: int
    levels: int

    @classmethod
    def fit(cls, data: np.ndarray, counts: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 1) -> IsolationForest:
        """Each tree splits ``rows`` random rows at random values until they are alone or the tree is deep enough.

        ``data`` has the distinct rows and ``counts`` how often each occurs.
        """
        rng = np.random.default_rng(seed)
        last = np.cumsum(counts)
        rows = min(rows, int(last[-1]))
        levels = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        shape = (trees, 2 ** (levels + 1))
        out = cls(np.zeros(shape, np.int16), np.full(shape, np.inf), np.zeros(shape, np.int32), np.zeros(shape),
                  rows, levels)
        for t in range(trees):
            todo, used = [(0, np.searchsorted(last, rng.choice(int(last[-1]), rows, replace=False), "right"), 0)], 1
            while todo:
                node, own, depth = todo.pop()
                spread = np.flatnonzero(np.ptp(data[own], axis=0) > 0) if len(own) > 1 else []
                if depth == levels or not len(spread):
                    out.child[t, node] = node
                    out.depth[t, node] = depth + _usual_depth(len(own))
                    continue
                c = rng.choice(spread)
                cut = rng.uniform(data[own, c].min(), data[own, c].max())
                left = data[own, c] <= cut
                out.column[t, node], out.value[t, node], out.child[t, node] = c, cut, used
                todo += [(used, own[left], depth + 1), (used + 1, own[~left], depth + 1)]
                used += 2
        return out

    def score(self, data: np.ndarray) -> np.ndarray:
        """From 0 to 1: the shorter the paths that isolate a row, the higher."""
        total, every = np.zeros(len(data)), np.arange(len(data))
        for column, value, child, depth in zip(self.column, self.value, self.child, self.depth, strict=True):
            at = np.zeros(len(data), np.int64)
            for _ in range(self.levels):
                at = child[at] + (data[every, column[at]] > value[at])
            total += depth[at]
        return 2.0 ** (-total / len(self.column) / max(float(_usual_depth(self.rows)), 1e-9))


def threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, most_lost: float) -> float:
    """The score above which rejecting gains most: bad rows caught less good rows lost, of which at most a share may go.

    ``good`` and ``bad`` are the numbers of such rows with each score.
    """
    if not good.sum() or not bad.sum():
        return 1.0
    cuts = np.unique(scores[good + bad > 0])
    lost = np.array([good[scores > c].sum() for c in cuts]) / good.sum()
    caught = np.array([bad[scores > c].sum() for c in cuts]) / bad.sum()
    gain = np.where(lost <= most_lost, caught - lost, -1.0)
    return float(cuts[int(np.argmax(gain))])


def base_failed() -> F.Column:
    """Under 20 words, or over 30 % of the words in repeated runs."""
    return (F.col("n_words") < 20) | (F.lit(100) * F.col("n_repeat_words") > F.lit(30) * F.col("n_words"))


def count_ratios(counted: DataFrame) -> DataFrame:
    """``(symbols, marks, upper, n, good, bad)``: how many rows have the same ratios, and how many of them each label.

    ``counted`` has a nullable ``_label`` and the rule counts.  As ratios come
    in coarse steps, the result has at most 150 rows.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False).astype(float)
            counts = np.stack([batch.column(1 + i).to_numpy() for i in range(len(STATISTICS))], 1)
            steps, at = np.unique(ratios(counts), axis=0, return_inverse=True)
            sums = [np.bincount(at.ravel(), marks, len(steps)).astype(np.int64) for marks in (np.ones(len(label)), label > 0, label <= 0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*steps.T, *sums)],
                                             names=["symbols", "marks", "upper", "n", "good", "bad"])

    steps = ["symbols", "marks", "upper"]
    return (
        counted.select("_label", *STATISTICS)
        .mapInArrow(tally, "symbols double, marks double, upper double, n long, good long, bad long")
        .groupBy(*steps).agg(*(F.sum(c).alias(c) for c in ("n", "good", "bad"))).orderBy(*steps)
    )


def filter_by_rules(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality", trees: int = 100, most_lost: float = 0.01) -> DataFrame:
    """``key``, the rule counts, ``base_failed``, ``anomaly`` and ``kept``, one row for each row of ``documents``.

    The forest's trees draw their rows from all documents that pass the fixed
    rules.  Its threshold comes from all of these with a label (1 is good): it
    rejects at most the share ``most_lost`` of the good ones.  Without documents
    to fit on or labels of both kinds only the two fixed rules reject.  A null
    or empty text fails them.
    """
    counted = stored(rule_statistics(documents, [key], text), "statistics")
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(F.col(label).cast("int")).alias("_label"))
    found = count_ratios(counted.where(~base_failed()).join(known, key, "left")).toPandas()
    model = None
    if found["n"].sum() > 1:
        data = found[["symbols", "marks", "upper"]].to_numpy()
        forest = IsolationForest.fit(data, found["n"].to_numpy(), trees)
        model = documents.sparkSession.sparkContext.broadcast(
            (forest, threshold(forest.score(data), found["good"].to_numpy(), found["bad"].to_numpy(), most_lost)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(1 + i).to_numpy(zero_copy_only=False) for i in range(len(STATISTICS))], 1)
            score = model.value[0].score(ratios(counts)) if model else np.zeros(len(counts))
            usual = pa.array(score <= (model.value[1] if model else 1.0))
            failed = batch.column(1 + len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pc.and_(pc.invert(failed), usual)],
                names=[*batch.schema.names, "anomaly", "kept"])

    judged = counted.withColumn("base_failed", base_failed())
    return judged.mapInArrow(judge, wider(judged.schema, anomaly="double", kept="boolean"))
