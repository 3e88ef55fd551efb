"""Conversations as token ids, with a mask of the tokens that a model should learn to say.

A whole conversation becomes one text, which is encoded once:

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi!<|end|>

The three marks are tokens of their own.  What looks like a mark in a role or
text gets a backslash more behind its first character, which reading takes
away again.  Tokens and turns both lie in order, so a binary search finds the
tokens of each turn that is to be learned.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.llm.store import wider

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# How the vocabulary's authors cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHATS = 256


def escape(text: str) -> str:
    """``text`` without any mark in it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learn: str) -> tuple[str, np.ndarray]:
    """The text of a conversation, and where in its bytes the texts of role ``learn`` begin and end."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        begin = at + len(head.encode())
        at = begin + len(body.encode())
        if role == learn:
            spans.append((begin, at))
        parts += head, body, END
        at += len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


class Vocabulary:
    """A byte-level vocabulary file and the three marks behind its ids."""

    def __init__(self, ranks: bytes):
        words = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        marks = {mark: max(words.values()) + i for i, mark in enumerate((TURN, TEXT, END), 1)}
        self.encoding = tiktoken.Encoding("chats", pat_str=WORDS, mergeable_ranks=words, special_tokens=marks)
        self.turn, self.text, self.end = marks.values()
        self.lengths = np.zeros(self.end + 1, np.int64)
        for word, number in [*words.items(), *((m.encode(), n) for m, n in marks.items())]:
            self.lengths[number] = len(word)

    def encode(self, text: str, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text's tokens, and which of them lie in one of the ordered spans."""
        tokens = self.encoding.encode_to_numpy(text, allowed_special="all")
        ends = np.cumsum(self.lengths[tokens])
        first = np.searchsorted(ends, spans[:, 0], side="right")
        behind = np.maximum(first, np.searchsorted(ends - self.lengths[tokens], spans[:, 1], side="left"))
        edges = np.bincount(first, minlength=len(tokens) + 1) - np.bincount(behind, minlength=len(tokens) + 1)
        return tokens, np.cumsum(edges[:-1]) > 0

    def decode(self, tokens: np.ndarray) -> str:
        return self.encoding.decode_bytes(tokens.tolist()).decode()


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def format_chats(rows: DataFrame, vocabulary: bytes, learn: str = "assistant", key: str = "conv_id") -> DataFrame:
    """``(key, tokens, learned)``: one row for each conversation; ``learned`` is true for the tokens to learn.

    ``rows`` has the columns ``key``, ``turn``, ``role`` and ``text``; others
    are not used.  Turns are in the order of their number; rows of the same
    number are all kept, ordered by role and text.  A turn without a number
    comes first.  A null role or text counts as empty.  Rows without a key
    form one conversation.

    The vocabulary (about a megabyte) is broadcast.  A conversation must fit
    in a task's memory, as it becomes one row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy(F.col(key).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    schema = wider(rows.select(key).schema, tokens="array<int>", learned="array<boolean>")
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, _CHATS):
                part = batch.slice(low, _CHATS)
                encoded = [own.encode(*render([(t["role"], t["text"]) for t in turns], learn)) for turns in part.column(1).to_pylist()]
                cuts = pa.array(np.append(0, np.cumsum([len(tokens) for tokens, _ in encoded])), pa.int32())
                tokens, learned = (np.concatenate(c) for c in zip(*encoded, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(cuts, pa.array(tokens.astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(learned))], names=schema.fieldNames())

    return chats.mapInArrow(work, schema)


def _parse(own: Vocabulary, tokens: np.ndarray, learned: np.ndarray) -> tuple[list[dict], list[str], int]:
    """Turns, learned texts and length of a conversation, from its tokens alone."""
    turns = []
    starts, middles, ends = (np.flatnonzero(tokens == mark) for mark in (own.turn, own.text, own.end))
    for start, middle, end in zip(starts, middles, ends, strict=True):
        role, text = own.decode(tokens[start + 1:middle]), own.decode(tokens[middle + 1:end])
        turns.append({"role": unescape(role), "text": unescape(text)})
    edges = np.flatnonzero(np.diff(np.concatenate([[False], learned, [False]]).astype(np.int8)))
    texts = [unescape(own.decode(tokens[a:b])) for a, b in edges.reshape(-1, 2)]
    return turns, texts, len(own.decode(tokens))


def read_chats(chats: DataFrame, vocabulary: bytes, key: str = "conv_id") -> DataFrame:
    """``(key, turns, texts, n_chars)``: what ``format_chats`` wrote, read back from tokens and mask.

    ``turns`` are pairs of role and text, ``texts`` what the mask marks, one
    for each stretch of tokens, and ``n_chars`` the length of the whole text
    with its marks.
    """
    schema = wider(chats.select(key).schema, turns="array<struct<role: string, text: string>>", texts="array<string>", n_chars="long")
    kinds = (pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.list_(pa.string()), pa.int64())
    shared = chats.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, _CHATS):
                part = batch.slice(low, _CHATS)
                read = [_parse(own, tokens.values.to_numpy(), learned.values.to_numpy(zero_copy_only=False))
                        for tokens, learned in zip(part.column(1), part.column(2), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*read, strict=True), kinds, strict=True))],
                    names=schema.fieldNames())

    return chats.select(key, "tokens", "learned").mapInArrow(work, schema)
