"""Packing token sequences of documents into fixed training windows.

The sum-of-squares rule places each document into the open window whose fill level keeps the
squared counts of open windows per level smallest. The counts stand in one array with an entry
per level, so a placement costs the same however many windows are open.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.words import release_memory, split_words

WINDOW_TOKENS = 2048
END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Words whose ids a task remembers (about 150 bytes each).
REMEMBERED_WORDS = 500_000

# New words are encoded together, this many at a time, with a sign between them.
_TOGETHER = 64
_BETWEEN = "\x00"

Piece = tuple[int, int, np.ndarray]  # document, first token, tokens


class WordTokenizer:
    """Ids of texts by a tokenizer that lower-cases, drops white space and keeps letters apart from
    other signs. Each different word is encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        # Lower-case ASCII letters need no normalizing, which takes half of the time.
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.forget()

    def forget(self) -> None:
        # The ids of the word at place p are _ids[_bounds[p] : _bounds[p + 1]].
        self._places: dict[int, int] = {}
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def _learn(self, words: dict[int, str]) -> None:
        """Remember the ids of new words, given by their hashes."""
        letters = {key: word.lower() for key, word in words.items() if word.isascii() and word.isalpha()}
        alone = {key: word for key, word in words.items() if _BETWEEN in word}
        others = {key: word for key, word in words.items() if key not in letters and key not in alone}
        found, lengths = [self._ids], [np.zeros(0, np.int64)]
        for tokenizer, between, group in ((self._letters, "!", letters), (self._tokenizer, _BETWEEN, others)):
            listed, sign = list(group.values()), tokenizer.encode(between, add_special_tokens=False).ids[0]
            joined = [f" {between} ".join(listed[i : i + _TOGETHER]) for i in range(0, len(listed), _TOGETHER)]
            for encoded in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
                ids = np.array(encoded.ids, "<u4")
                ends = ids == sign
                found.append(ids[~ends])
                lengths.append(np.diff(np.flatnonzero(ends), prepend=-1, append=len(ids)) - 1)
        for word in alone.values():
            found.append(np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4"))
            lengths.append(np.array([len(found[-1])]))
        for key in (*letters, *others, *alone):
            self._places[key] = len(self._places)
        self._ids = np.concatenate(found)
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers; none for NULL."""
        # Special tokens written out in a text hold several words: such texts are encoded whole.
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        for i, ids in enumerate(self._encode_by_word(texts)):
            yield np.array(self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4") if special[i] else ids

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for words in split_words(texts, letters_apart=True):
            if not len(words.hashes):
                yield from [self._ids[:0]] * words.documents
                continue
            different, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            keys = different.tolist()
            if len(self._places) + len(keys) > REMEMBERED_WORDS:
                self.forget()
            new = [i for i, key in enumerate(keys) if key not in self._places]
            if new:
                at, data = first[new], words.data.tobytes()
                spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
                self._learn({keys[i]: data[a:b].decode() for i, (a, b) in zip(new, spans, strict=True)})
            places = np.fromiter(map(self._places.__getitem__, keys), np.int64, len(keys))[which]
            lengths = self._bounds[places + 1] - self._bounds[places]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self._ids[np.arange(ends[-1]) + np.repeat(self._bounds[places] - ends[:-1], lengths)]
            bounds = ends[words.bounds].tolist()
            yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class Packer:
    """Open windows by fill level. ``add`` returns the windows that a document completes."""

    def __init__(self, size: int = WINDOW_TOKENS):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def _level(self, length: int) -> int:
        """The fill level (0: a new window) to which adding ``length`` raises the sum least."""
        after = self.counts[length : self.size + 1].copy()
        before = self.counts[: self.size + 1 - length]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] = -2 * before[-1] + 1 if length < self.size else 0
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, document: int, tokens: np.ndarray) -> list[list[Piece]]:
        whole = len(tokens) // self.size * self.size
        full = [[(document, at, tokens[at : at + self.size])] for at in range(0, whole, self.size)]
        rest = tokens[whole:]
        if len(rest):
            level = self._level(len(rest))
            window = self._open[level].pop() if level else []
            self.counts[level] -= level > 0
            window.append((document, whole, rest))
            if level + len(rest) == self.size:
                full.append(window)
            else:
                self._open[level + len(rest)].append(window)
                self.counts[level + len(rest)] += 1
        return full

    def finish(self) -> Iterator[list[Piece]]:
        """Close all windows: the emptiest are poured into the fullest, cutting documents, so
        that at most one stays short."""
        windows = [(level, window) for level, held in enumerate(self._open) for window in held]
        low, high = 0, len(windows) - 1
        pieces: list[Piece] = []
        while low <= high:
            level, window = windows[high]
            while level < self.size and (pieces or low < high):
                if not pieces:
                    pieces = windows[low][1]
                    low += 1
                document, start, tokens = pieces.pop()
                space = self.size - level
                window.append((document, start, tokens[:space]))
                if len(tokens) > space:
                    pieces.append((document, start + space, tokens[space:]))
                level += min(space, len(tokens))
            high -= 1
            yield window
        while pieces:
            window, level = [], 0
            while pieces and level < self.size:
                document, start, tokens = pieces.pop()
                window.append((document, start, tokens[: self.size - level]))
                if len(tokens) > self.size - level:
                    pieces.append((document, start + self.size - level, tokens[self.size - level :]))
                level += len(window[-1][2])
            yield window
        self.__init__(self.size)


_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_EMITTED = 512  # windows per batch


def _pack(path: str, size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer, packer = _tokenizer(path), Packer(size)
    ids: list[int | None] = []
    totals: list[int] = []
    sequence = TaskContext.get().partitionId() << 40

    def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
        nonlocal sequence
        columns: list[list] = [[] for _ in range(7)]
        for window in windows:
            offset = 0
            for document, start, tokens in window:
                for column, value in zip(columns, (ids[document], start, len(tokens), totals[document], sequence, offset, tokens.tobytes()), strict=True):
                    column.append(value)
                offset += len(tokens)
            sequence += 1
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in _SCHEMA.split(", ")])

    full: list[list[Piece]] = []
    for batch in batches:
        for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text")), strict=True):
            tokens = np.append(encoded, np.uint32(END_OF_TEXT))
            ids.append(doc_id)
            totals.append(len(tokens))
            full += packer.add(len(ids) - 1, tokens)
            if len(full) >= _EMITTED:
                yield rows(full)
                full = []
    tokenizer.forget()
    for window in packer.finish():
        full.append(window)
        if len(full) >= _EMITTED:
            yield rows(full)
            full = []
    yield rows(full)
    release_memory()


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenize every text, end it with id 1 and place all ids into windows of fixed length.

    Each task packs the documents of its partition, so nothing is shuffled; at most one window
    per task stays short. Documents longer than a window fill whole windows first. Returns one
    row per piece: doc_id, ``start`` in its document's ids, ``length``, ``doc_tokens`` (ids of
    the document), ``sequence_id`` of the window, ``offset`` in it and ``ids`` (little-endian
    unsigned 32-bit integers).

    A NULL or empty text has only the end id. Repeated rows and rows without doc_id are packed
    like others. Only ``doc_id`` and ``text`` are read. ``tokenizer_dir`` holds
    ``word_bpe_49k.json``; it defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return documents.select("doc_id", "text").mapInArrow(partial(_pack, path, window_tokens), _SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training windows, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
