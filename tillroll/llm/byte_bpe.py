"""Byte-level BPE: encode texts to token ids and decode ids to bytes, in Arrow batches.

Bytes are written as printable characters (the byte table), so that the
tokenizers library can merge them.  Text is cut before spaces, where
byte-level pre-tokenisers start a new piece; a task encodes each distinct piece
once and remembers its ids.  Definitions that change the text first
(normalisers) are not supported.  A null text counts as empty and has no ids.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import map_slices, texts_of

#: Pieces of text that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A new piece starts at every such space.
SPACE_BEFORE_TEXT = re.compile(r" (?=\S)")
#: Letters that certainly end where the match ends.
WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-@\[-`{-~\s]|\Z)")
REMEMBERED_PIECES = 1_000_000


def byte_characters() -> list[str]:
    """The printable character of each byte: itself where printable, else the next one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(x if x in printable else next(spare)) for x in range(256)]


def tokenizer_from_ranks(path: str) -> str:
    """The tokenizers definition (JSON) of a file of base64 tokens and ranks.

    Every way to join two tokens into a third is a merge, in the order of the
    third's rank; a piece that is itself a token is never split.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    characters = byte_characters()
    written = {token: "".join(characters[x] for x in token) for token in ranks}
    merges = [(written[a], written[b]) for token in sorted(ranks, key=ranks.get) for k in range(1, len(token))
              if (a := token[:k]) in ranks and (b := token[k:]) in ranks]
    tokenizer = Tokenizer(models.BPE({written[x]: rank for x, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class LearnedPieces(dict):
    """Ids of pieces of text that follow a space, encoded when first asked for.

    The letters at the start of a piece are remembered as a piece of their own,
    as they recur before other punctuation.  A piece that starts with white
    space is a KeyError: the space before it may not start a new piece.
    """

    def __init__(self, encode_word: Callable[[str], bytes], encode_text: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode_word, self.encode_text, self.rests = encode_word, encode_text, {}

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise KeyError(piece)
        word = x.group() if (x := WORD.match(piece)) else ""
        if word == piece:
            ids = self.encode_word(word)
        else:
            rest = piece[len(word):] if word else f" {piece}"
            if (after := self.rests.get(rest)) is None:
                after = self.encode_text(rest)
                if len(self.rests) < REMEMBERED_PIECES // 10:
                    self.rests[rest] = after
            ids = (self[word] if word else b"") + after
        if len(self) < REMEMBERED_PIECES:  # frequent pieces are among the first
            self[piece] = ids
        return ids


class ByteCoder:
    """Encodes and decodes with one tokenizer definition; kept for the life of a worker process."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.pieces = LearnedPieces(self._encode_word, lambda x: self._encode_whole([x])[0])
        self.tokens = self._token_bytes(definition)
        self.characters = dict(enumerate(byte_characters()))

    def _token_bytes(self, definition: str) -> list[bytes]:
        """The bytes of each token id, by the reversed byte table; added tokens stand for their own text."""
        of = {x: k for k, x in enumerate(byte_characters())}
        added = {x["id"] for x in json.loads(definition).get("added_tokens", [])}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for text, k in vocabulary.items():
            tokens[k] = text.encode() if k in added else bytes(of[x] for x in text)
        return tokens

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [_packed(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _written(self, word: str) -> str:
        """A space and letters in the characters of the byte table."""
        return f" {word}".encode().decode("latin-1").translate(self.characters)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a space and letters, which are one piece and so need only the merges."""
        return _packed([x.id for x in self.model.tokenize(self._written(word))])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [x.split(" ") for x in texts]
        firsts, get = self._encode_whole([row[0] for row in cut]), self.pieces.__getitem__
        for k, row in enumerate(cut):
            try:
                firsts[k] += b"".join(map(get, islice(row, 1, None)))
            except KeyError:  # spaces next to other white space: cut only before text
                first, *rest = SPACE_BEFORE_TEXT.split(texts[k])
                firsts[k] = self._encode_whole([first])[0] + b"".join(map(get, rest))
        return firsts

    def offsets(self, texts: list[str]) -> list[list[int]]:
        """The code point at which each token starts; tokens within one character share it."""
        return [[start for start, _ in x.offsets] for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of ids; exact also where tokens split a character."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(definition: str) -> ByteCoder:
    return ByteCoder(definition)


def id_lists(rows: list[bytes]) -> pa.Array:
    """An Arrow list array of the ids in each row."""
    ends = np.cumsum([0, *(len(x) // 4 for x in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 decoded: bool = False, offsets: bool = False) -> DataFrame:
    """One row per document: its id and ``ids``.

    ``decoded`` adds the bytes that the ids decode to, ``offsets`` the code
    point at which each token starts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batch: pa.RecordBatch) -> dict:
        coder, texts = _coder(shared.value), texts_of(batch, text_col)
        rows = coder.encode(texts)
        return {id_col: batch.column(id_col), "ids": id_lists(rows)} | (
            {"decoded": [coder.decode(x) for x in rows]} if decoded else {}) | (
            {"offsets": coder.offsets(texts)} if offsets else {})

    source = docs.select(id_col, text_col)
    fields = [source.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField("decoded", T.BinaryType())] * decoded + [T.StructField("offsets", T.ArrayType(T.IntegerType()))] * offsets
    return map_slices(source, encode, T.StructType(fields))


def decode_ids(encoded: DataFrame, definition: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per list of ids: its id, the ``decoded`` bytes, and ``text`` with any broken character replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batch: pa.RecordBatch) -> dict:
        rows = [_coder(shared.value).decode(np.array(x or [], "<u4").tobytes()) for x in batch.column(ids_col).to_pylist()]
        return {id_col: batch.column(id_col), "decoded": rows, "text": [x.decode("utf-8", "replace") for x in rows]}

    source = encoded.select(id_col, ids_col)
    return map_slices(source, decode, T.StructType([source.schema[id_col], T.StructField("decoded", T.BinaryType()), T.StructField("text", T.StringType())]))


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to, per document."""
    return encode_texts(docs, definition, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the many-language vocabulary and decode it again."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_from_ranks(ranks))
