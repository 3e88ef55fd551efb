"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts arrive as Arrow string columns.  They are cut into blocks of half a
megabyte (a longer text is a block of its own), so the memory a task needs
does not depend on the number of rows in a batch.  Every separator is an
ASCII byte, and no byte of a longer UTF-8 character is one, so working on
bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 512 << 10

_ALL = np.arange(256)
_WHITE = np.isin(_ALL, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Words end at white space only, or at everything that is neither a digit, an ASCII letter nor beyond ASCII.
BETWEEN_SPACES = ~_WHITE
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A)) | (
    (_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
_LOWER = _ALL.astype(np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {}


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits; another salt gives an independent hash."""
    h = h ^ np.uint64((salt * 0xA24BAED4963EE407 + 0x2545F4914F6CDD1D) % 2**64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers_to(n: int, base: np.uint64) -> np.ndarray:
    """The powers 0 to ``n`` of ``base`` modulo 2**64; kept for the next block."""
    if len(_powers.get(base, [])) <= n:
        _powers[base] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)
    return _powers[base]


class TextBlock:
    """The words of some consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``codes``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, lower: bool = True, word: np.ndarray = BETWEEN_SPACES):
        self.offsets = offsets
        self.codes = _LOWER[raw] if lower else raw
        self._total = None
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = word[self.codes]
        opens = np.zeros(len(raw) + 1, bool)
        opens[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | opens[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | opens[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        n = len(self.codes)
        if self._total is None:
            self._total = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTES[self.codes] * _powers_to(n, _BASE)[:n], out=self._total[1:])
        return mix((self._total[ends] - self._total[starts]) * _powers_to(n, _INVERSE)[starts]
                   + (ends - starts).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.spans(self.starts, self.ends)

    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(total[self.offsets])


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one text, and the word each begins with."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = hashes[:n].copy()
    for j in range(1, size):
        rolled = rolled * _STEP + hashes[j:j + n]
    last = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(n) + size <= last[:n])
    return mix(rolled[at], size), at


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, 48-bit hash) of every distinct run of ``size`` words, sorted; a shorter text's words are one run."""
    counts = np.diff(first)
    found, at = windows(hashes, first, size)
    texts, parts = [np.searchsorted(first, at, "right") - 1], [found]
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        if len(short):
            rolled = hashes[first[short]]
            for j in range(1, k):
                rolled = rolled * _STEP + hashes[first[short] + j]
            texts.append(short)
            parts.append(mix(rolled, k))
    # One sort of single numbers: the text above, the hash below.
    both = np.concatenate(texts).astype(np.uint64) << np.uint64(48) | np.concatenate(parts) >> np.uint64(16)
    both.sort()
    both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64(2**48 - 1)


def text_blocks(column: pa.Array, lower: bool = True, word: np.ndarray = BETWEEN_SPACES,
                limit: int = BLOCK_BYTES, rows: int = 2**16 - 1) -> Iterator[tuple[int, TextBlock]]:
    """Cut a string column into blocks; yields each block's first row and its words (null counts as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffers = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(buffers[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1, low + 1)
        high = min(high, low + rows, len(column))
        own = offsets[low:high + 1]
        yield low, TextBlock(data[own[0]:own[-1]], own - own[0], lower, word)
        low = high


def one_text(text: str | None, lower: bool = True, word: np.ndarray = BETWEEN_SPACES) -> TextBlock:
    """The words of a single text."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    return TextBlock(raw, np.array([0, len(raw)]), lower, word)
