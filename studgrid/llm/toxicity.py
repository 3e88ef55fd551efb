"""Toxicity by weak supervision.

Many crude voters look at a text: insults from a word list, and word beginnings
that toxic texts hold more often.  A generative model estimates from their
votes alone how often each fires on toxic and on other texts, and which repeat
each other.  Its posterior labels train a linear classifier on hashed words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studgrid.llm.linear import fit_logistic, sigmoid
from studgrid.llm.sampling import join_sample, sample_ids
from studgrid.llm.store import wider
from studgrid.llm.words import ALPHANUMERIC, TextBlock, mix, one_text, text_blocks

# Common insults; further voters are found in labelled rows.
INSULTS = ["idiot", "moron", "stupid", "scum", "trash", "loser", "clown", "worthless", "pathetic", "disgusting",
           "idiota", "imbécil", "estúpido", "basura", "dummkopf", "arschloch", "abschaum", "crétin", "connard", "ordure"]
BITS = 22
BEGINNINGS = (4, 5, 6, 7, 8)
SHARE = 0.006


def word_pieces(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of each whole word and of its beginnings of four to eight bytes."""
    owner = block.texts()
    texts, values = [owner], [mix(block.hashes(), 30)]
    for size in BEGINNINGS:
        long = block.ends - block.starts >= size
        texts.append(owner[long])
        values.append(mix(block.spans(block.starts[long], block.starts[long] + size), 31))
    return np.concatenate(texts), (np.concatenate(values) >> np.uint64(64 - BITS)).astype(np.int64)


def _counted(text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    both, n = np.unique(text << BITS | bucket, return_counts=True)
    return both >> BITS, both & (2**BITS - 1), n


def choose_voters(row: np.ndarray, bucket: np.ndarray, share: np.ndarray, label: np.ndarray,
                  insults: list[str], most: int = 120) -> np.ndarray:
    """Votes (rows x voters): a listed word occurs, or a piece typical of toxic labelled rows occurs (often)."""
    n, room = len(label), 2**BITS
    listed = [int(mix(one_text(w, word=ALPHANUMERIC).hashes(), 30)[0] >> np.uint64(64 - BITS)) for w in insults]
    rules = [(b, 0.0) for b in dict.fromkeys(listed)]
    # Of near copies, which share their smallest hashes, one counts: else any word of theirs would seem typical.
    lows = np.zeros((n, 3), np.uint64)
    for j in range(3):
        value = np.full(n, np.uint64(2**64 - 1))
        np.minimum.at(value, row, mix(bucket.astype(np.uint64), 40 + j))
        lows[:, j] = value
    single = np.zeros(n, bool)
    single[np.unique(lows, axis=0, return_index=True)[1]] = True
    toxic, clean = (label[row] == 1) & single[row], (label[row] == 0) & single[row]
    for least in (0.0, SHARE):
        fires = share >= least
        yes = np.bincount(bucket[toxic & fires], minlength=room)
        no = np.bincount(bucket[clean & fires], minlength=room)
        value = np.where((yes >= 4) & (yes >= 9 * no), yes * np.log((yes + 0.5) / (no + 0.5)), 0)
        rules += [(int(b), least) for b in np.argsort(-value)[:most] if value[b] > 0]
    votes = np.zeros((n, len(rules)), bool)
    order = np.argsort(bucket, kind="stable")
    sorted_buckets = bucket[order]
    for j, (b, least) in enumerate(rules):
        own = order[np.searchsorted(sorted_buckets, b):np.searchsorted(sorted_buckets, b, "right")]
        votes[row[own[share[own] >= least]], j] = True
    return votes


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that each row is toxic, from votes alone.

    Each round estimates every voter's rate of firing on either class, and how
    far voters fire together within a class; a voter's weight is shared with
    those it repeats.  A voter that doesn't fire abstains, as most know one
    language only; a text on which none fires counts as clean.
    """
    p = np.clip(votes.any(1).astype(float), 0.02, 0.98)
    x = votes.astype(float)
    for _ in range(rounds if votes.size else 0):
        prior = np.clip(p.mean(), 0.01, 0.5)
        hit = np.clip((p @ x + 0.2) / (p.sum() + 1), 1e-4, 0.999)
        stray = np.clip(((1 - p) @ x + 0.01) / ((1 - p).sum() + 1), 1e-5, hit)
        off = (x - hit) * np.sqrt(p)[:, None]
        together = off.T @ off
        spread = np.sqrt(np.diag(together)) + 1e-9
        weight = 1 / np.maximum(1, (np.clip(together / np.outer(spread, spread), 0, 1) ** 2).sum(1))
        p = np.where(votes.any(1), sigmoid(np.log(prior / (1 - prior)) + x @ (weight * np.log(hit / stray))), 0.01)
    return p


def _inputs(n: int, row: np.ndarray, column: np.ndarray, share: np.ndarray, width: int) -> np.ndarray:
    """Two inputs for each chosen piece: that it occurs, and the root of its share."""
    x = np.zeros((n, 2 * width), np.float32)
    x[row, column] = 1
    x[row, width + column] = np.minimum(1, np.sqrt(share * 30))
    return x


def fit_toxicity(sizes: np.ndarray, row: np.ndarray, bucket: np.ndarray, count: np.ndarray, label: np.ndarray,
                 insults: list[str], width: int = 800) -> tuple[np.ndarray, np.ndarray]:
    """A column for each bucket (-1: unused), and the classifier's weights with the intercept last."""
    column = np.full(2**BITS, -1, np.int32)
    if not len(sizes):
        return column, np.append(np.zeros(2 * width), -3.0)
    share = count / np.maximum(sizes, 1)[row]
    believed = label_model(choose_voters(row, bucket, share, label, insults))
    often = np.minimum(1, np.sqrt(share * 30))
    pull = np.abs(np.bincount(bucket, often * (believed - believed.mean())[row], 2**BITS))
    chosen = np.argsort(-pull)[:width]
    column[chosen] = np.arange(width)
    own = column[bucket] >= 0
    x = _inputs(len(sizes), row[own], column[bucket[own]], share[own], width)
    return column, fit_logistic(x, believed, np.ones(len(x)), penalty=3e-4)


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", insults: list[str] = INSULTS, sample_rows: int = 6000) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: toxic) and ``predicted`` (1 from 0.5 on).

    ``training`` says by columns of ``key`` which labels may be used; at most
    ``sample_rows`` labelled documents are read to find voters and to train.
    Only the text is scored, all of it.  Null and empty texts get the score of
    a text without any known word; columns named like the new ones are replaced.  Without labels only the listed insults vote.
    """
    documents = documents.drop("score", "predicted")
    known = sample_ids(labels.where(training & F.col(label).isNotNull())
                       .select(key, F.col(label).cast("int").alias("_label")), sample_rows, key)
    source = join_sample(documents.where(training).select(key, text), known, key).select(key, "_label", text)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, block in text_blocks(batch.column(2), word=ALPHANUMERIC):
                row, bucket, count = _counted(*word_pieces(block))
                cuts = np.searchsorted(row, np.arange(len(block) + 1))
                spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                rest = batch.slice(low, len(block))
                yield pa.RecordBatch.from_arrays(
                    [rest.column(0), rest.column(1), pa.array(block.counts),
                     pa.array([bucket[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
                     pa.array([np.minimum(count[a:b], 65535).astype(np.uint16).tobytes() for a, b in spans], pa.binary())],
                    names=[key, "_label", "n", "buckets", "counts"])

    schema = wider(source.drop(text).schema, n="long", buckets="binary", counts="binary")
    sample = source.mapInArrow(pieces, schema).dropDuplicates([key]).orderBy(key).drop(key).collect()
    buckets = [np.frombuffer(r["buckets"], np.uint32) for r in sample]
    empty = [np.zeros(0, np.uint32)]
    model = fit_toxicity(
        np.array([r["n"] for r in sample]), np.repeat(np.arange(len(sample)), [len(b) for b in buckets]),
        np.concatenate(buckets or empty).astype(np.int64),
        np.concatenate([np.frombuffer(r["counts"], np.uint16) for r in sample] or empty).astype(float),
        np.array([r["_label"] for r in sample]), insults)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column, weights = shared.value
        width = len(weights) // 2
        for batch in batches:
            scores = [np.zeros(0)]
            for _, block in text_blocks(batch.column(at), word=ALPHANUMERIC):
                row, bucket = word_pieces(block)
                own = column[bucket] >= 0
                row, bucket, count = _counted(row[own], bucket[own])
                share = count / np.maximum(block.counts, 1)[row]
                add = weights[column[bucket]] + weights[width + column[bucket]] * np.minimum(1, np.sqrt(share * 30))
                scores.append(sigmoid(np.bincount(row, add, len(block)) + weights[-1]))
            score = np.concatenate(scores)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=[*batch.schema.names, "score", "predicted"])

    return documents.mapInArrow(judge, wider(documents.schema, score="double", predicted="int"))
