"""Words of Arrow text columns as 64-bit hashes, computed on whole batches with numpy.

A word is a run of bytes that a rule accepts, after A-Z are lower-cased. Both rules
look at ASCII bytes only, so they never split a UTF-8 character. The hash of a word is a
polynomial over its bytes modulo 2**64, read off two prefix sums, so no Python object is
made per word. Two different words collide with a chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)

# Words are what stands between spaces, tabs and line ends.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

# Words are runs of digits, letters A-Z and all non-ASCII characters.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

_LETTER = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_SIGN = (_BYTES < 0x80) & ~_LETTER
_APOSTROPHE = 0x27

# Text is worked on in pieces of about this many bytes, whole documents each.
PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def release_memory() -> None:
    """Give memory that Arrow and the C library hold for later back to the system; for the end of a
    task, as workers stay for the next ones."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lowered = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
    return mix((lowered + 1).astype(np.uint64) * _BASE)


_VALUES = _byte_values()
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; kept for later calls of the same process."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        both = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        if size > 4 * PIECE_BYTES:
            return both[0], both[1]
        _powers = (both[0], both[1])
    return _powers


@dataclass
class Words:
    """Words of the documents ``first`` .. ``first + len(bounds) - 2`` of a column."""

    first: int
    bounds: np.ndarray  # words of document i: bounds[i] .. bounds[i + 1]
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray  # the documents' bytes, as stored

    @property
    def documents(self) -> int:
        return len(self.bounds) - 1

    def owner(self) -> np.ndarray:
        """For each word the position of its document in this piece."""
        return np.repeat(np.arange(self.documents), np.diff(self.bounds))


def _split(first: int, data: np.ndarray, offsets: np.ndarray, accepts: np.ndarray, letters_apart: bool) -> Words:
    n = len(data)
    inside = accepts[data]
    begins, stops = inside.copy(), inside.copy()
    if n:
        apart = ~(inside[:-1] & inside[1:])
        if letters_apart:
            letter, sign = _LETTER[data], _SIGN[data]
            apart |= (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:] & (data[:-1] != _APOSTROPHE))
        begins[1:] &= apart
        stops[:-1] &= apart
        edges = offsets[(offsets > 0) & (offsets < n)]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _powers_up_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data)


def split_words(texts: pa.Array, accepts: np.ndarray = SPACED, letters_apart: bool = False) -> Iterator[Words]:
    """The words of every text, in pieces of whole documents. NULL has no words.

    With ``letters_apart``, words also end between an ASCII letter and another ASCII character,
    except after an apostrophe ("don't" is "don" and "'t").
    """
    column = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + PIECE_BYTES, "right")) - 1
        high = min(max(high, low + 1), len(column))
        own = offsets[low : high + 1]
        yield _split(low, data[own[0] : own[-1]], own - own[0], accepts, letters_apart)
        low = high


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` consecutive words at each word position, and where they are valid.

    A run is valid if it ends inside the document in which it begins.
    """
    n = len(words.hashes)
    out = np.zeros(n, np.uint64)
    for step in range(min(length, n)):
        out[: n - step] += words.hashes[step:] * np.uint64(pow(0xD6E8FEB86659FD93, step + 1, 1 << 64))
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return mix(out + np.uint64(length)), np.arange(n) + length <= last


def shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``length`` words per document, as (document position, hash), sorted.

    A document of fewer words, but not none, has its whole word sequence as one shingle.
    """
    hashes, valid = runs(words, length)
    owner, counts = words.owner(), np.diff(words.bounds)
    docs, found = owner[valid], hashes[valid]
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if len(short):
            docs = np.concatenate([docs, short])
            found = np.concatenate([found, runs(words, size)[0][words.bounds[short]]])
    order = np.lexsort((found, docs))
    docs, found = docs[order], found[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (found[1:] != found[:-1])
    return docs[new], found[new]
