"""Find benchmark items in documents, also with small edits.

By the q-gram lemma, a passage within k edits of an item of m bytes shares at
least m - q + 1 - k*q of its q-grams, and the shared ones lie in a band of
k + 1 neighbouring diagonals (place in the text minus place in the item).
Shared q-grams are counted in bands that overlap by half; only regions that
reach the bound are aligned, within their band.

Items that repeat a q-gram often, such as rows of digits, would share it with a
repetitive text in a product of places.  For them the q-grams are counted per
stretch of text instead, which needs one count per place and finds the same
matches after more alignments.

Texts are compared as UTF-8 bytes with ASCII letters in lower case and each run
of ASCII punctuation and white space as one blank, in items and documents
alike.  No match reaches over the end of a document.  Null texts match nothing,
and items shorter than ``Q`` bytes are too short to tell.  Repeated rows are
searched one by one; items with equal texts all match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import map_slices

Q = 10
EDIT_SHARE = 0.08
BLOCK_BYTES = 4 << 20
TABLE_BITS = 22
#: An item with more places of one q-gram counts as repetitive.
PLACES_OF_GRAM = 8
PAIRS_AT_ONCE = 1 << 21

PLAIN = bytes(ord(chr(x).lower()) if chr(x).isalnum() else 32 for x in range(128)) + bytes(range(128, 256))


def plain_bytes(text: str) -> tuple[bytes, np.ndarray]:
    """The text as it is compared, and for each of its bytes the place after it in the UTF-8 text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(PLAIN), np.uint8)
    blank = data == 32
    kept = np.flatnonzero(~(blank & np.append(True, blank[:-1])[: len(blank)]))
    return data[kept].tobytes(), kept + 1


def _gram_codes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the q-gram at each place."""
    size = max(0, len(data) - Q + 1)
    head = np.ndarray(size, "<u8", data, strides=(1,)) if size else np.zeros(0, "<u8")
    tail = np.ndarray(size, "<u2", data, offset=8, strides=(1,)) if size else np.zeros(0, "<u2")
    codes = head * np.uint64(0x9E3779B97F4A7C15)
    codes ^= tail.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return codes * np.uint64(0xFF51AFD7ED558CCD)


class ItemIndex:
    """Q-grams of a block of benchmark items."""

    def __init__(self, items: tuple[tuple[int, bytes], ...]) -> None:
        self.ids = np.array([x[0] for x in items], np.int64)
        self.texts = [x[1] for x in items]
        self.lengths = np.array([len(x) for x in self.texts])
        self.budget = np.minimum((EDIT_SHARE * self.lengths).astype(int), (self.lengths - Q) // Q)
        self.least = self.lengths - Q + 1 - self.budget * Q
        codes = np.concatenate([_gram_codes(x) for x in self.texts])
        grams = self.lengths - Q + 1
        item = np.repeat(np.arange(len(items)), grams)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(grams) - grams, grams)
        order = np.lexsort((place, item, codes))
        codes, item, place = codes[order], item[order], place[order]
        first = np.append(True, (codes[1:] != codes[:-1]) | (item[1:] != item[:-1]))
        times = np.diff(np.append(np.flatnonzero(first), len(codes)))
        self.repetitive = np.zeros(len(items), bool)
        self.repetitive[item[first][times > PLACES_OF_GRAM]] = True
        kept = first | ~self.repetitive[item]
        self.codes, self.item, self.place = codes[kept], item[kept], place[kept]
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[self.codes >> np.uint64(64 - TABLE_BITS)] = True

    def regions(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Items and first diagonals to align: from a budget below the bands with enough shared q-grams."""
        codes = _gram_codes(data)
        places = np.flatnonzero(self.seen[codes >> np.uint64(64 - TABLE_BITS)])
        codes = codes[places]
        low, high = np.searchsorted(self.codes, codes, "left"), np.searchsorted(self.codes, codes, "right")
        some = high > low
        places, low, times = places[some], low[some], (high - low)[some]
        width, size = self.budget + 1, len(data)
        keys, counts, hits = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        cuts = np.searchsorted(np.cumsum(times), np.arange(PAIRS_AT_ONCE, times.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE), "right")
        for a, b in pairwise([0, *cuts.tolist()]):
            n = times[a:b]
            pairs = np.repeat(low[a:b], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item, at = self.item[pairs], np.repeat(places[a:b], n)
            often = self.repetitive[item]
            hits.append((item[often], at[often]))
            item, diagonal = item[~often], (at - self.place[pairs] + size)[~often]
            keys, where = np.unique(np.append(keys, item << 40 | diagonal // width[item]), return_inverse=True)
            counts = np.bincount(where, np.append(counts, np.ones(len(item), np.int64)), len(keys)).astype(np.int64)
        near = np.append(keys[1:] == keys[:-1] + 1, False)[: len(keys)]
        both = counts + np.where(near, np.append(counts[1:], 0)[: len(keys)], 0)
        keys = np.concatenate([keys[both >= self.least[keys >> 40]], *self._stretches(hits, size)])
        return keys >> 40, ((keys & (1 << 40) - 1) - 1) * width[keys >> 40] - size

    def _stretches(self, hits: list[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[np.ndarray]:
        """Bands in which a repetitive item may start: those before stretches of its length with enough of its q-grams."""
        if not hits:
            return
        items, places = (np.concatenate(x) for x in zip(*hits, strict=True))
        for item in np.unique(items).tolist():
            at, least, width = np.sort(places[items == item]), int(self.least[item]), int(self.budget[item]) + 1
            if len(at) < least:
                continue
            low, high = at[least - 1 :] - int(self.lengths[item]) - width + Q + size, at[: len(at) - least + 1] + width + size
            fits = high >= low
            change = np.zeros((2 * size + 2 * width) // width + 3, np.int64)
            np.add.at(change, np.maximum(low[fits], 0) // width, 1)
            np.add.at(change, high[fits] // width + 1, -1)
            yield item << 40 | np.flatnonzero(np.cumsum(change) > 0)

    def search(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Item number, end place and edits of each match; bands that meet in one place give it once."""
        items, starts = self.regions(data)
        text = np.frombuffer(data, np.uint8)
        found: dict[tuple[int, int], int] = {}
        for first in range(0, len(items), 4096):
            some = items[first : first + 4096]
            edits, ends = self._align(text, some, starts[first : first + 4096])
            for k in np.flatnonzero(edits <= self.budget[some]):
                key = (int(some[k]), int(ends[k]))
                found[key] = min(int(edits[k]), found.get(key, 1 << 30))
        yield from ((item, end, edits) for (item, end), edits in found.items())

    def _align(self, text: np.ndarray, items: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least edits of each whole item against text within two neighbouring bands and a budget around them, and where it ends."""
        lengths = self.lengths[items]
        letters = np.zeros((len(items), lengths.max()), np.uint8)
        for k, item in enumerate(items):
            letters[k, : lengths[k]] = np.frombuffer(self.texts[item], np.uint8)
        shift = np.arange(4 * (int(self.budget[items].max()) + 1))
        edits = np.zeros((len(items), len(shift) + 1), np.int32)
        edits[:, -1] = 1 << 20
        last = edits[:, :-1].copy()
        for row in range(letters.shape[1]):
            at = starts[:, None] + (shift + row)
            other = (text[np.clip(at, 0, len(text) - 1)] != letters[:, row, None]) | (at < 0) | (at >= len(text))
            step = np.minimum(edits[:, :-1] + other, edits[:, 1:] + 1)
            edits[:, :-1] = np.minimum.accumulate(step - shift, axis=1) + shift
            if (done := lengths == row + 1).any():
                last[done] = edits[done, :-1]
        best = last.argmin(1)
        return last[np.arange(len(items)), best], starts + best + lengths


@lru_cache(maxsize=4)
def _index(items: tuple[tuple[int, bytes], ...]) -> ItemIndex:
    return ItemIndex(items)


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[tuple[int, bytes], ...]]:
    """The benchmark's items in blocks of at most BLOCK_BYTES, but for a longer single item."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("long"), text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        text = plain_bytes(row[1])[0].rstrip()
        if len(text) < Q:
            continue
        if block and size + len(text) > BLOCK_BYTES:
            yield tuple(block)
            block, size = [], 0
        block.append((row[0], text))
        size += len(text)
    if block:
        yield tuple(block)


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and item found in it: ``edits`` of the best place and its ``end`` in UTF-8 bytes.

    All documents are searched for one block of items at a time.
    """
    source = docs.select(id_col, text_col)
    schema = T.StructType([source.schema[id_col], *(T.StructField(x, T.LongType()) for x in ("item_id", "edits", "end"))])
    found = source.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark, item_id, item_text):
        shared = source.sparkSession.sparkContext.broadcast(items)

        def search(batch: pa.RecordBatch, shared=shared) -> dict:
            index = _index(shared.value)
            texts = [plain_bytes(x or "") for x in batch.column(1).to_pylist()]
            firsts = np.cumsum([0, *(len(x) + 1 for x, _ in texts)])
            items, starts = index.regions(b"\xff".join([*(x for x, _ in texts), b""]))
            ends = starts + index.lengths[items] + 4 * (index.budget[items] + 1)
            low, high = (np.clip(np.searchsorted(firsts, x, "right") - 1, 0, len(texts) - 1) for x in (starts, ends))
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for row in sorted({row for a, b in set(zip(low.tolist(), high.tolist(), strict=True)) for row in range(a, b + 1)}):
                text, places = texts[row]
                for item, end, edits in index.search(text):
                    best[row, item] = min((edits, int(places[min(end, len(text)) - 1])), best.get((row, item), (1 << 30, 0)))
            return {id_col: batch.column(0).take(pa.array([row for row, _ in best], pa.int64())), "item_id": [index.ids[x] for _, x in best],
                    "edits": [x for x, _ in best.values()], "end": [x for _, x in best.values()]}

        found = found.unionByName(map_slices(source, search, schema))
    return found


def without_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item is found."""
    return docs.join(find_items(docs, benchmark, id_col).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
