"""Corpus operators against brute force, exact round trips and held-out text."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import (byte_bpe, decontamination, licences, quality, range_coder, repeats, secrets,
                          similar, token_files, trigrams, warc)
from tillroll.session import fresh_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def definition():
    return byte_bpe.tokenizer_from_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))


def test_trigram_queries():
    assert trigrams.trigram_query("AKIA[0-9]+") == [frozenset({"akia"})]
    assert trigrams.trigram_query("(abc|de)f") == [frozenset({"abcf", "def"})]
    assert trigrams.trigram_query("[0-9a-f]{24,}") == []
    assert trigrams.trigram_query("(abc)?x+") == []


def test_secrets_match_plain_search(docs, texts):
    found = rows(secrets.scan_secrets(docs))
    for k, text in texts.items():
        plain = {(m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24}
        assert {(x.start, x.end) for x in found[k].spans if x.kind == "hex"} == plain
    assert [x.kind for x in found[12].spans] == ["assign", "hex"]
    # Made-up values: the first match is too short and still uses up its text.
    assert secrets.find_spans(["secret=token:abcdefgh"], secrets.SECRET_RULES) == [[]]
    hidden = rows(secrets.redact_secrets(docs))
    assert hidden[12].text.startswith('made-up [REDACTED]" ') and hidden[0].text is None and hidden[7].text == texts[7]


def test_quality_measures(docs, texts):
    found = rows(quality.judge(docs))
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert found[10].n_dup_lines == 29 and not found[10].kept and found[4].kept and not found[0].kept
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {k for k, r in found.items() if r.kept}


def test_similar_texts(docs):
    members, links = similar.join_similar(docs)
    found = rows(members)
    assert {k: r.class_id for k, r in found.items() if r.class_id != k} == {5: 4, 6: 4}
    assert (found[5].text_id, found[5].n_links, found[6].n_links, found[0].n_links) == (4, 1, 1, 0)
    assert [(r.a, r.b) for r in links.collect()] == [(4, 6)]
    assert {r.doc_id for r in similar.one_of_each(docs).collect()} == set(found) - {5, 6}


def test_large_groups_of_near_copies_lose_no_link(spark, texts, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(similar, "ALL_PAIRS", 4)
    pick, base = random.Random(3), texts[4].split()
    copies = {}
    for k in range(90):  # each copy edits an earlier one, so that many pairs lie near the threshold
        words = (copies[pick.randrange(k)] if k else " ".join(base)).split()
        for _ in range(2):
            words[pick.randrange(len(words))] = f"edit{pick.randrange(9)}"
        copies[k] = " ".join(words)
    shingles = {k: {tuple(x[i : i + 5]) for i in range(len(x) - 4)} for k, x in ((k, x.split()) for k, x in copies.items())}
    linked = {k: {o for o in copies if copies[o] != copies[k] and len(shingles[k] & shingles[o]) >= 0.8 * len(shingles[k] | shingles[o])} for k in copies}
    classes = {}
    for k in copies:
        waiting = [k]
        while waiting:
            if (node := waiting.pop()) not in classes:
                classes[node] = k
                waiting += linked[node]
    found = rows(similar.join_similar(spark.createDataFrame(list(copies.items()), "doc_id long, text string"))[0])
    assert {k: r.n_links for k, r in found.items()} == {k: len(x) for k, x in linked.items()}
    assert {k: r.class_id for k, r in found.items()} == classes and 0 < max(map(len, linked.values())) < 89


def test_shared_values_are_counted_over_all_columns(monkeypatch):
    monkeypatch.setattr(similar, "MATRIX_COLUMNS", 7)
    sets = [np.unique(np.random.default_rng(k).integers(0, 60, 5 * k)) for k in range(8)]
    assert similar.shared_counts(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_benchmark_items_with_edits(spark, docs, no_docs, texts):
    item = texts[11][50:250]
    edited = texts[7][:500] + " " + item[:80].upper() + "xy" + item[82:] + " " + texts[7][500:900]
    some = docs.select("doc_id", "text").union(spark.createDataFrame([(50, edited)], "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, item), (5, "zz " * 60)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(some, items).collect()}
    assert found.keys() == {(11, 1), (11, 4), (50, 1), (50, 4)} and found[11, 1] == 0 and 0 < found[50, 1] <= 2
    assert decontamination.without_items(docs, items).count() == docs.count() - 1
    assert decontamination.find_items(no_docs, items).count() == decontamination.find_items(docs, items.limit(0)).count() == 0


def test_token_ids_match_the_rank_library(docs, odd_docs, no_docs, texts, definition):
    import base64

    import tiktoken
    with open(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, definition, offsets=True)
    for k, row in rows(encoded).items():
        assert row.ids == other.encode_ordinary(texts[k] or "") and len(row.offsets) == len(row.ids)
    assert {k: r.text for k, r in rows(byte_bpe.decode_ids(encoded, definition)).items()} == {k: x or "" for k, x in texts.items()}
    assert byte_bpe.encode_texts(odd_docs, definition).count() == odd_docs.count() and byte_bpe.encode_texts(no_docs, definition).count() == 0


def test_cut_texts_have_the_ids_of_whole_texts(definition):
    pick = random.Random(1)
    parts = ["a", "é", " ", " ", "\n", "\r", "\t", "'s", "12", "!", "\xa0", "\u3000", "\x1f", "\x85", "\0", "漢", "<|endoftext|>", "the"]
    texts = ["漢\r \xa0 \xa0", "a\n \nb", *("".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(5000))]
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        other = file.read()
    for coder in map(byte_bpe.ByteCoder, (definition, other)):
        whole = coder.tokenizer.encode_batch(texts, add_special_tokens=False)
        found = coder.encode(texts)
        assert found == [np.array(x.ids, "<u4").tobytes() for x in whole]
        assert [coder.decode(x).decode() for x in found] == texts


def test_range_coder_round_trip():
    tokens = np.random.default_rng(1).zipf(1.3, (3, 50, range_coder.LANES)) % 1000
    coder = range_coder.RangeCoder(range_coder.scaled_frequencies(np.bincount(tokens.ravel(), minlength=1000)))
    states, words = coder.encode(tokens)
    assert (coder.decode(states, words, 50) == tokens).all()
    assert (coder.decode(states[1:2], words[1:2], 50) == tokens[1:2]).all()


def test_token_files_round_trip(spark, docs, odd_docs, no_docs, texts, definition, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 20_000)
    folder = fresh_folder(spark, "token-test")
    files = token_files.write_token_files(docs, definition, 7, folder)
    found = rows(token_files.read_token_files(files, folder))
    ids = {k: r.ids for k, r in rows(byte_bpe.encode_texts(docs, definition)).items()}
    assert files.count() > 1 and found.keys() == texts.keys()
    for k, row in found.items():
        assert row.ids_crc32 == zlib.crc32(np.array([*ids[k], 7], "<u4").tobytes())
    for table in (odd_docs, no_docs):
        folder = fresh_folder(spark, "token-test")
        assert token_files.read_token_files(token_files.write_token_files(table, definition, 7, folder), folder).count() == table.count()


def test_page_archives(spark):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a/ b", long, "x"), (2, None, long, "x"), (3, "u", "short", "x"), (4, "u", "short", "x"), (5, "u", None, "x"), (9, "u", long, "x"), (None, "u", long, "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    folder = fresh_folder(spark, "page-test")
    index = warc.write_bundles(warc.with_revisits(table), folder)
    found = rows(warc.read_bundles(index, folder), "page_id")
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 3: ("response", None), 4: ("response", None), 5: ("response", None), 9: ("response", None), None: ("response", None)}
    assert {(found[k].payload_bytes, found[k].payload_digest) for k in (1, 2, 9)} == {(len(long.encode()), hashlib.sha1(long.encode()).hexdigest())}
    assert warc.read_bundles(warc.write_bundles(warc.with_revisits(table.limit(0)), folder + "x"), folder + "x").count() == 0


def cut_plainly(texts):
    seen, kept = set(), {}
    for k, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if (part := data[at : at + 100]) in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        kept[k] = bytes(x for x, g in zip(data, gone, strict=True) if not g)
    return kept


@pytest.mark.parametrize("limit", [repeats.GROUP_SEGMENTS, 1])
def test_repeated_strings_are_cut(docs, texts, limit, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_SEGMENTS", limit)
    assert {k: bytes(r.kept) for k, r in rows(repeats.remove_repeats(docs)).items()} == cut_plainly(texts)
