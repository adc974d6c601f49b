"""Pack tokenised documents into windows of fixed length, with hardly any padding.

Documents arrive one by one.  A document longer than a window fills whole
windows first; the rest goes where it keeps the sum of squares smallest: of
all fill levels that have room, the one that leaves the squared counts of
partly filled windows lowest, or a new window.  ``levels`` counts the windows
at each fill level.  So no level piles up, and a document soon meets a window
that it fills exactly.

Windows still open at the end of a task, or once there are ``OPEN_WINDOWS``,
are settled: the emptiest are cut up to fill the others.  What a task has left
in the end is cut into lengths that are powers of two, which need no padding.
Tasks pack on their own, so there is no shuffle, and a lost task packs the same
windows again.

A null or empty text has the end id alone.  Repeated rows are packed one by
one, rows without an id too.  An empty table gives no windows.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import slices, texts_of
from tillroll.llm.byte_bpe import ByteCoder

WINDOW = 4096
OPEN_WINDOWS = 2048
WINDOWS_OF_A_TASK = 1 << 40
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Part of a document: its id, first token's place, ids as bytes, and the document's number of tokens.
Piece = tuple[int | None, int, bytes, int]


class WordCoder(ByteCoder):
    """Encodes with vocabularies of lower-case words that mark word ends instead of spaces."""

    def _written(self, word: str) -> str:
        return word.lower().encode().decode("latin-1").translate(self.characters)


@lru_cache(maxsize=2)
def _coder(definition: str) -> WordCoder:
    return WordCoder(definition)


def _tokens(pieces: list[Piece]) -> int:
    return sum(len(x[2]) for x in pieces) // 4


def _cut(pieces: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` tokens, and the others."""
    taken, pieces = [], list(reversed(pieces))
    while size:
        doc, start, ids, total = pieces.pop()
        if (length := len(ids) // 4) > size:
            pieces.append((doc, start + size, ids[4 * size :], total))
            ids, length = ids[: 4 * size], size
        taken.append((doc, start, ids, total))
        size -= length
    return taken, pieces[::-1]


class Packer:
    """Places documents by sum of squares; hands out finished windows."""

    def __init__(self, window: int = WINDOW) -> None:
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.n_open = 0

    def add(self, doc: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document's ids; yields the windows that this fills."""
        total, width = len(ids) // 4, 4 * self.window
        whole = len(ids) - len(ids) % width
        for at in range(0, whole, width):
            yield [(doc, at // 4, ids[at : at + width], total)]
        if size := total - whole // 4:
            piece = (doc, whole // 4, ids[whole:], total)
            level = self.best_level(size)
            pieces = self._take(level) if level else []
            pieces.append(piece)
            if level + size == self.window:
                yield pieces
            else:
                self._put(level + size, pieces)
                if self.n_open > OPEN_WINDOWS:
                    yield from self.settle()

    def best_level(self, size: int) -> int:
        """The fill level whose window should take ``size`` tokens, 0 for a new window; ties go to the fullest.

        Moving a window from level h to h + size changes the sum of squares by
        2 * (levels[h + size] - levels[h] + 1), and a new window by
        2 * levels[size] + 1; full windows do not count.
        """
        last = self.window - size
        change = 2 * (self.levels[size:] - self.levels[: last + 1]) + 2
        change[last] -= 1  # a full window leaves the sum
        change[self.levels[: last + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[size] + 1
        return last - int(change[::-1].argmin())

    def _put(self, level: int, pieces: list[Piece]) -> None:
        self.open[level].append(pieces)
        self.levels[level] += 1
        self.n_open += 1

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def settle(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with what the emptiest hold; one at most stays open."""
        waiting = [self._take(level) for level in range(1, self.window) for _ in range(len(self.open[level]))]
        low, spare = 0, []
        while low < len(waiting):
            fullest = waiting.pop()
            room = self.window - _tokens(fullest)
            while room and (spare or low < len(waiting)):
                if not spare:
                    spare, low = waiting[low], low + 1
                some, spare = _cut(spare, min(room, _tokens(spare)))
                fullest += some
                room -= _tokens(some)
            if room:
                spare = fullest
            else:
                yield fullest
        if spare:
            self._put(_tokens(spare), spare)

    def finish(self) -> Iterator[list[Piece]]:
        """The remaining windows; the last tokens in lengths that are powers of two."""
        yield from self.settle()
        left = next((self._take(k) for k in range(1, self.window) if self.open[k]), [])
        while left:
            some, left = _cut(left, 1 << _tokens(left).bit_length() - 1)
            yield some


def pack_documents(docs: DataFrame, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: its ids (little-endian, 32 bits each) and its place in a window.

    ``sequence_id`` names the window and ``offset`` the piece's place there;
    ``start`` is the place in the document, which has ``doc_tokens`` ids,
    ``end_id`` included.  Windows have ``window`` tokens or a power of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, end = Packer(window), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() * WINDOWS_OF_A_TASK

        def table(windows: Iterable[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for pieces in windows:
                at = 0
                for doc, start, ids, total in pieces:
                    rows.append((doc, start, len(ids) // 4, ids, total, number, at))
                    at += len(ids) // 4
                number += 1
            columns = zip(*rows, strict=True) if rows else [()] * 7
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in slices(batches):
            encoded = _coder(shared.value).encode(texts_of(batch, text_col))
            yield table(x for doc, ids in zip(batch.column(0).to_pylist(), encoded, strict=True) for x in packer.add(doc, ids + end))
        yield table(packer.finish())

    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(pack, PIECES)


def packing_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into training sequences; returns each piece's place and its ids' checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition, 2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
