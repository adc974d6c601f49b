"""Write token ids of a corpus as compressed binary files in document order, and read them back.

Layout of a file (little-endian): blocks of range-coded ids, then a footer of
JSON that lists for each block its offset, number of tokens, words, checksum
and checkpoint, then the compressed document table (ids and lengths), then the
footer's length in the last eight bytes.  All files of a folder share one
table of token frequencies, counted over the whole corpus, in ``frequencies``.

Every document ends with ``end_id``; a null text has that id alone.  Documents
are in ascending order of their ids, nulls first; equal ids stay separate
documents, in no set order.  An empty table gives an empty folder.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.batches import slices
from tillroll.llm.byte_bpe import _coder
from tillroll.llm.files import new_file, open_file
from tillroll.llm.range_coder import LANES, RangeCoder, scaled_frequencies
from tillroll.session import fresh_folder

BLOCK_TOKENS = 1 << 16
BLOCKS_AT_ONCE = 32
FILE_TOKENS = 1 << 24


def _packed_tokens(docs: DataFrame, definition: str, end_id: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids with the end id, packed, and their number; each task ends with a row of its ids' ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, end = zstandard.ZstdCompressor(1), np.array([end_id], "<u4").tobytes()
        names, counts = ["doc_id", "n_tokens", "packed", "counts"], np.zeros(size, np.int64)
        for batch in slices(batches):
            rows = [x + end for x in _coder(shared.value).encode([x or "" for x in batch.column(1).to_pylist()])]
            counts += np.bincount(np.frombuffer(b"".join(rows), "<u4"), minlength=size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array([len(x) // 4 for x in rows], pa.int64()),
                pa.array([pack.compress(_planes(x)) for x in rows], pa.binary()), pa.nulls(len(rows), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                          pa.array([pack.compress(counts.astype("<i8").tobytes())])], names)

    return docs.select(id_col, text_col).mapInArrow(encode, "doc_id long, n_tokens long, packed binary, counts binary")


def _planes(ids: bytes) -> bytes:
    """The ids' first bytes, then their second bytes and so on, which pack better."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _token_counts(tokens: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in all documents; one row per id reaches the driver."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.frombuffer(zstandard.decompress(packed.as_py()), "<i8")
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counts = np.zeros(size, np.int64)
    found = tokens.where("counts is not null").select("counts").mapInArrow(count, "token long, n long")
    for row in found.groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row.token] = row.n
    return counts


class _FileWriter:
    """Gathers ids into full blocks and writes them; keeps the footer."""

    def __init__(self, out: pa.NativeFile, coder: RangeCoder) -> None:
        self.out, self.coder, self.blocks, self.waiting, self.size = out, coder, [], [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BLOCK_TOKENS * BLOCKS_AT_ONCE:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK_TOKENS * BLOCK_TOKENS
            self._write(ids[:whole].reshape(-1, BLOCK_TOKENS // LANES, LANES), BLOCK_TOKENS)
            self.waiting, self.size = [ids[whole:]], len(ids) - whole

    def _write(self, tokens: np.ndarray, count: int) -> None:
        states, words = self.coder.encode(tokens)
        for state, block in zip(states, words, strict=True):
            data = block.astype("<u4").tobytes()
            self.blocks.append({"offset": self.out.tell(), "tokens": count, "bytes": len(data), "crc32": zlib.crc32(data),
                                "checkpoint": state.astype("<u8").tobytes().hex()})
            self.out.write(data)

    def close(self, doc_ids: list[int | None], lengths: list[int]) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)]).astype(np.uint32)
        whole = len(ids) // BLOCK_TOKENS * BLOCK_TOKENS
        if whole:
            self._write(ids[:whole].reshape(-1, BLOCK_TOKENS // LANES, LANES), BLOCK_TOKENS)
        if rest := len(ids) - whole:
            padded = np.concatenate([ids[whole:], np.full(-rest % LANES, np.argmax(self.coder.frequency), np.uint32)])
            self._write(padded.reshape(1, -1, LANES), rest)
        table = zstandard.compress(json.dumps([doc_ids, lengths]).encode())
        footer = json.dumps({"blocks": self.blocks, "table": len(table)}).encode()
        self.out.write(table + footer + len(footer).to_bytes(8, "little"))


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents into ``folder``; returns one row per file (name, order, number of tokens)."""
    spark = docs.sparkSession
    at = fresh_folder(spark, "token_ids")
    size = max(end_id + 1, len(_coder(definition).tokens))
    _packed_tokens(docs, definition, end_id, size, id_col, text_col).write.option("compression", "none").parquet(at)
    tokens = spark.read.parquet(at)
    frequencies = scaled_frequencies(_token_counts(tokens, size))
    with new_file(folder, "frequencies") as out:
        out.write(frequencies.astype("<i8").tobytes())
    shared = spark.sparkContext.broadcast(frequencies)
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (x for x in slices(batches) if x.num_rows)
        if (first := next(parts, None)) is None:
            return
        order = TaskContext.get().partitionId()
        name, doc_ids, lengths = f"part-{order:06d}.tokens", [], []
        with new_file(folder, name) as out:
            writer = _FileWriter(out, RangeCoder(shared.value))
            for batch in (x for some in ([first], parts) for x in some):
                doc_ids += batch.column(0).to_pylist()
                lengths += batch.column(1).to_pylist()
                writer.add(np.concatenate([_unpacked(x) for x in batch.column(2).to_pylist()]))
            writer.close(doc_ids, lengths)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([order], pa.int32()), pa.array([sum(lengths)], pa.int64())], ["name", "part", "n_tokens"])

    ordered = tokens.where("counts is null").drop("counts").repartitionByRange(max(1, -(-total // FILE_TOKENS)), "doc_id").sortWithinPartitions("doc_id")
    written = f"{fresh_folder(spark, 'token_files')}"
    ordered.mapInArrow(write, "name string, part int, n_tokens long").write.parquet(written)
    return spark.read.schema("name string, part int, n_tokens long").parquet(written)


@lru_cache(maxsize=2)
def _frequencies(folder: str) -> RangeCoder:
    with open_file(folder, "frequencies") as file:
        return RangeCoder(np.frombuffer(file.read(), "<i8"))


def read_footer(file: pa.NativeFile) -> tuple[list[dict], list[int | None], list[int]]:
    """A file's blocks, document ids and document lengths."""
    size = file.size()
    length = int.from_bytes(file.read_at(8, size - 8), "little")
    footer = json.loads(file.read_at(length, size - 8 - length))
    table = file.read_at(footer["table"], size - 8 - length - footer["table"])
    return footer["blocks"], *json.loads(zstandard.decompress(table))


def read_blocks(file: pa.NativeFile, blocks: list[dict], coder: RangeCoder) -> np.ndarray:
    """The ids of some blocks of equal length, in order; a damaged block is an error."""
    words = []
    for block in blocks:
        data = file.read_at(block["bytes"], block["offset"])
        if zlib.crc32(data) != block["crc32"]:
            raise ValueError(f"the block at {block['offset']} is damaged")
        words.append(np.frombuffer(data, "<u4"))
    states = np.stack([np.frombuffer(bytes.fromhex(x["checkpoint"]), "<u8") for x in blocks])
    tokens = coder.decode(states, words, -(-blocks[0]["tokens"] // LANES))
    return tokens.reshape(len(blocks), -1)[:, : blocks[0]["tokens"]].ravel()


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document: file part, id, place of its first token in the file, and its packed ids' length and checksum."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with open_file(folder, name) as file:
                    yield from _documents(file, part, _frequencies(folder))

    return files.select("name", "part").repartition(max(1, files.count()), "part").mapInArrow(
        read, "part int, doc_id long, first long, n_tokens long, ids_crc32 long")


def _documents(file: pa.NativeFile, part: int, coder: RangeCoder) -> Iterator[pa.RecordBatch]:
    """Decode a file some blocks at a time and cut the ids into documents."""
    blocks, doc_ids, lengths = read_footer(file)
    full = [x for x in blocks if x["tokens"] == BLOCK_TOKENS]
    groups = [full[k : k + BLOCKS_AT_ONCE] for k in range(0, len(full), BLOCKS_AT_ONCE)] + [[x] for x in blocks[len(full):]]
    left, sums, done = np.zeros(0, np.uint32), [], 0
    for group in groups:
        left = np.concatenate([left, read_blocks(file, group, coder)])
        at = 0
        while done < len(lengths) and at + lengths[done] <= len(left):
            sums.append(zlib.crc32(left[at : at + lengths[done]].astype("<u4").tobytes()))
            at += lengths[done]
            done += 1
        left = left[at:]
    firsts = np.cumsum([0, *lengths])[:-1]
    yield pa.RecordBatch.from_arrays([pa.array([part] * len(sums), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(firsts, pa.int64()),
                                      pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                                     ["part", "doc_id", "first", "n_tokens", "ids_crc32"])


def token_file_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to files, read the files, and return each document's place, length and checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = fresh_folder(spark, "token_corpus")
    files = write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition, 0, folder)
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return read_token_files(files, folder).join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
