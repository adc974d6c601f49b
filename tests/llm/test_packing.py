"""Packing: every token in one place, no padding, and the placement rule itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import packing

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    with open(WORDS, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    found = Tokenizer.from_file(WORDS)
    found.encode_special_tokens = True
    return found


def check_windows(pieces, window):
    windows = defaultdict(list)
    for x in pieces:
        windows[x.sequence_id].append(x)
    for parts in windows.values():
        at = 0
        for x in sorted(parts, key=lambda x: x.offset):
            assert x.offset == at and x.length > 0
            at += x.length
        assert at == window or at & at - 1 == 0 and at < window
    return windows


def test_cut_texts_have_the_ids_of_whole_texts(definition, tokenizer):
    pick = random.Random(1)
    parts = ["a", "É", "é", " ", " ", "\n", "\t", "'s", "12", "!", "\xa0", "\x1f", "\x85", "漢", "Σ", "İ", "<|endoftext|>", "The"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(5000)]
    whole = [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert packing.WordCoder(definition).encode(texts) == whole


def test_every_token_is_packed_once(odd_docs, no_docs, texts, definition, tokenizer):
    pieces = packing.pack_documents(odd_docs, definition, 2).collect()
    check_windows(pieces, packing.WINDOW)
    found = defaultdict(list)
    for x in pieces:
        found[x.doc_id].append(x)
    for k, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        copies = 2 if k == 4 else 1  # this row is repeated
        assert {x.doc_tokens for x in found[k]} == {len(ids)}
        assert sum(x.length for x in found[k]) == copies * len(ids)
        for x in found[k]:
            assert x.ids == ids[x.start : x.start + x.length].tobytes()
    assert packing.pack_documents(no_docs, definition, 2).collect() == []


def test_documents_go_where_the_sum_of_squares_is_least():
    packer, pick = packing.Packer(20), random.Random(2)
    for k in range(500):
        size, open_before = pick.randrange(1, 20), packer.levels.copy()

        def squares(level):
            after = open_before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            return int((after**2).sum())

        allowed = [0, *(x for x in range(1, 21 - size) if open_before[x])]
        assert squares(packer.best_level(size)) == min(map(squares, allowed))
        for pieces in packer.add(k, b"\0" * 4 * size):
            assert packing._tokens(pieces) == 20
        assert packer.n_open == packer.levels.sum() == sum(map(len, packer.open))


@pytest.mark.parametrize("limit", [2, 2048])
def test_open_windows_stay_few_and_lose_nothing(monkeypatch, limit):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", limit)
    packer, windows, sizes = packing.Packer(64), [], [33, 40, 1, 64, 130, 50] * 50
    for k, size in enumerate(sizes):  # most fill over half a window and never fit together
        windows += packer.add(k, np.arange(size, dtype="<u4").tobytes())
        assert packer.n_open <= limit
    windows += packer.finish()
    assert all(packing._tokens(x) in (1, 2, 4, 8, 16, 32, 64) for x in windows)
    parts = sorted((doc, start, ids) for x in windows for doc, start, ids, _ in x)
    joined = defaultdict(bytes)
    for doc, _, ids in parts:
        joined[doc] += ids
    assert [joined[k] for k in range(len(sizes))] == [np.arange(x, dtype="<u4").tobytes() for x in sizes]


def test_report(spark, docs, texts, tokenizer, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.packing_report(spark, str(tmp_path)).collect()
    assert {x.doc_id for x in rows} == set(texts)
    for x in rows:
        ids = [*tokenizer.encode(texts[x.doc_id] or "", add_special_tokens=False).ids, 2][x.start : x.start + x.length]
        assert x.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
