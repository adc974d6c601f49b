"""Remove byte strings that repeat anywhere in a corpus.

A byte goes if a string of ``MIN_BYTES`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

1. Anchors.  Every window of MIN_BYTES picks the least hash of its short
   grams, so equal windows pick equal grams.  Neighbouring windows with one
   pick form a segment; segments are grouped by the picked gram.
2. Equal segments of a group repeat the first of them as a whole.
3. The different segments of a group go through a Burrows-Wheeler transform.
   Breadth-first backward extension finds the places where neighbouring
   suffixes differ in 1, 2, ... bytes and stops at MIN_BYTES; suffixes without
   a place between them share that many bytes.
4. A group with more than ``GROUP_SEGMENTS`` different segments is split by
   the hashes of its windows instead, so that no task holds it whole.

Texts are compared as UTF-8 bytes; null counts as empty.  Document ids should
be unique; rows that share an id are cut alike, and rows without one are kept whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.batches import map_slices, slices
from tillroll.llm.shingles import BASE, INVERSE, _powers_of, mixed
from tillroll.session import fresh_folder

MIN_BYTES = 100
GRAM = 24
PICKS = MIN_BYTES - GRAM + 1
GROUP_SEGMENTS = 20_000
CHUNK_BYTES = 2 << 20
#: A longer text is looked through in pieces that share all but one byte of a window; places have 24 bits.
PIECE_BYTES = 8 << 20
PLACE_BITS = np.uint64(24)
SEPARATOR = b"\xff"


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(data)))])


def _string_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * _powers_of(INVERSE, len(sums))[starts])


def segments_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, start, number of windows, picked gram's hash and own hash of every segment."""
    lengths = np.array([len(x) for x in texts], np.int64)
    firsts = np.cumsum(lengths + 1) - lengths - 1
    data = np.frombuffer(SEPARATOR.join([*texts, b""]), np.uint8)
    if len(data) < MIN_BYTES + 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, size = _prefix_sums(data), len(data) - GRAM + 1
    grams = mixed((sums[GRAM:] - sums[:size]) * _powers_of(INVERSE, size))
    least = grams >> PLACE_BITS << PLACE_BITS | np.arange(size, dtype=np.uint64)
    step = 1
    while step * 2 <= PICKS:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < PICKS:
        least = np.minimum(least[: step - PICKS], least[PICKS - step :])
    picked = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths + 1)[: len(picked)]
    valid = np.arange(len(picked)) + MIN_BYTES <= (firsts + lengths)[text]
    key = np.where(valid, picked, -1)
    change = np.flatnonzero(np.diff(key, prepend=-2))
    ends = np.append(change[1:], len(key))
    kept = key[change] >= 0
    starts, ends = change[kept], ends[kept]
    return text[starts], starts - firsts[text[starts]], ends - starts, grams[key[starts]].view(np.int64), _string_hashes(sums, starts, ends + MIN_BYTES - 1).view(np.int64)


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their first 128 bytes, by doubling the compared length."""
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.ndarray(size, ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    length = 8
    while True:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        ranks = np.empty(size, np.uint64)
        ranks[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])).astype(np.uint64)
        if length >= 128 or ranks[order[-1]] == size:
            return order
        keys = ranks << np.uint64(32)
        keys[:-length] |= ranks[length:]
        length *= 2


def shared_prefix_classes(data: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For suffixes in order, a number that neighbours share if ``least`` bytes are equal.

    ``differs`` marks suffixes that differ from the one before within the
    length reached so far.  Extending backward by one byte, a suffix differs
    if a mark lies between the two rows that it and its neighbour come from.
    """
    before = data[order - 1]
    source = np.argsort(before, kind="stable")
    letters = before[source]
    differs = np.append(True, letters[1:] != letters[:-1])
    open_rows = np.flatnonzero(~differs)
    for _ in range(least - 1):
        marks = np.cumsum(differs, dtype=np.int32)
        new = marks[source[open_rows]] != marks[source[open_rows - 1]]
        if not new.any():
            break
        differs[open_rows[new]] = True
        open_rows = open_rows[~new]
    return np.cumsum(differs) - 1


def repeated_windows(segments: list[bytes]) -> list[np.ndarray]:
    """For each segment, the starts of windows that also occur earlier; the segments are in corpus order."""
    lengths = np.array([len(x) + 1 for x in segments])
    firsts = np.cumsum(lengths) - lengths
    data = np.frombuffer(SEPARATOR.join([*segments, b""]), np.uint8)
    order = suffix_order(data)
    classes = shared_prefix_classes(data, order, MIN_BYTES)
    of = np.repeat(np.arange(len(segments)), lengths)
    valid = order + MIN_BYTES < (firsts + lengths)[of[order]]
    rows, classes = order[valid], classes[valid]
    first = np.full(classes.max(initial=0) + 1, len(data))
    np.minimum.at(first, classes, rows)
    later = np.sort(rows[rows > first[classes]])
    return np.split(later - firsts[of[later]], np.searchsorted(later, firsts[1:]))


def _runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Covered runs of bytes, from ascending starts of windows."""
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) > 1)
        yield from zip(starts[np.append(0, cuts + 1)].tolist(), (starts[np.append(cuts, -1)] + MIN_BYTES).tolist(), strict=True)


def segments_of_pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """As :func:`segments_of`, for texts of any length."""
    if sum(map(len, texts)) <= PIECE_BYTES:
        return segments_of(texts)
    found = []
    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text) - MIN_BYTES + 1), PIECE_BYTES):
            _, start, *others = segments_of([text[at : at + PIECE_BYTES + MIN_BYTES - 1]])
            found.append((np.full(len(start), k), start + at, *others))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _anchors(texts: DataFrame) -> DataFrame:
    def find(batch: pa.RecordBatch) -> dict:
        text, start, windows, gram, own = segments_of_pieces([x or b"" for x in batch.column(1).to_pylist()])
        return {"gram": gram, "own": own, "doc_id": batch.column(0).take(pa.array(text)), "start": start, "windows": windows}

    schema = texts.sparkSession.createDataFrame([], "gram long, own long, doc_id long, start int, windows int").schema
    return map_slices(texts, find, schema)


def _from_segments(segments: DataFrame) -> DataFrame:
    """Runs found by the transform; whole groups are gathered into chunks."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda x: x[1:3])
        found = [(doc, first + a, first + b) for (_, doc, first, _), starts in zip(rows, repeated_windows([x[3] for x in rows]), strict=True) for a, b in _runs(starts)]
        docs, starts, ends = zip(*found, strict=True) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["doc_id", "start", "end"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in slices(batches):
            for row in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                if size >= CHUNK_BYTES and row[0] != waiting[-1][0]:
                    yield search(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[3])
        if waiting:
            yield search(waiting)

    return segments.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "doc_id long, start int, end int")


def _from_windows(segments: DataFrame) -> DataFrame:
    """Runs in large groups: the first place of each window's 128-bit hash is found by a grouped minimum."""
    def windows(batch: pa.RecordBatch) -> dict:
        rows = list(zip(*(batch.column(k).to_pylist() for k in range(1, 4)), strict=True))
        digests = [hashlib.blake2b(text[k : k + MIN_BYTES], digest_size=16).digest() for _, _, text in rows for k in range(len(text) - MIN_BYTES + 1)]
        places = [(doc, first + k) for doc, first, text in rows for k in range(len(text) - MIN_BYTES + 1)]
        one, other = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return {"one": one, "other": other, "doc_id": [x for x, _ in places], "start": [x for _, x in places]}

    schema = segments.sparkSession.createDataFrame([], "one long, other long, doc_id long, start int").schema
    rows = map_slices(segments, windows, schema)
    first = rows.groupBy("one", "other").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = rows.join(first, ["one", "other"]).where(F.struct("doc_id", "start") > F.col("first"))
    return later.select("doc_id", "start", (F.col("start") + MIN_BYTES).alias("end"))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs of bytes (doc_id, start, end) covered by earlier strings; ``texts`` has doc_id and the bytes as text."""
    spark = texts.sparkSession
    group = Window.partitionBy("gram")
    marked = _anchors(texts).withColumns({
        "later": F.coalesce(F.lag("own").over(group.orderBy("own", "doc_id", "start")) == F.col("own"), F.lit(False)),
        "mixed": F.min("own").over(group) != F.max("own").over(group)})
    at = fresh_folder(spark, "segments")
    marked.where("later or mixed").select("gram", "doc_id", "start", "windows", "later").write.parquet(at)
    marks = spark.read.parquet(at)
    equal = marks.where("later").select("doc_id", "start", (F.col("start") + F.col("windows") + MIN_BYTES - 1).alias("end"))
    different = marks.where("not later")
    sizes = different.groupBy("gram").agg(F.count("*").alias("n"))
    places = different.join(sizes, "gram").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "windows", "n")).alias("places"))
    cut = texts.join(places, "doc_id").select(F.inline(F.transform("places", lambda x: F.struct(
        x["gram"].alias("gram"), F.col("doc_id").alias("doc_id"), x["start"].alias("start"),
        F.substring("text", x["start"] + 1, x["windows"] + MIN_BYTES - 1).alias("segment"), x["n"].alias("n")))))
    at = fresh_folder(spark, "different_segments")
    cut.write.parquet(at)
    cut = spark.read.parquet(at)
    return equal.union(_from_segments(cut.where(F.col("n") <= GROUP_SEGMENTS).drop("n"))).union(_from_windows(cut.where(F.col("n") > GROUP_SEGMENTS).drop("n")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))
    runs = repeated_runs(texts.where("doc_id is not null")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def cut(batch: pa.RecordBatch) -> dict:
        spans, kept = [], []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            merged: list[list[int]] = []
            for start, end in sorted((x["start"], x["end"]) for x in runs or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            places = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(places[::2], places[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in merged])
        return {"doc_id": batch.column(0), "n_bytes": [len(x) for x in batch.column(1).to_pylist()], "spans": spans, "kept": kept}

    schema = docs.sparkSession.createDataFrame([], "doc_id long, n_bytes long, spans array<struct<start int, end int>>, kept binary").schema
    return map_slices(texts.join(runs, "doc_id", "left"), cut, schema)


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
