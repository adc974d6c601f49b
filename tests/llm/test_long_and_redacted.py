"""Repeats far into long texts, and whole private keys.  Texts and keys are made up."""

import random

import numpy as np
import pytest

from tillroll.llm import repeats, secrets


def test_repeats_beyond_16_mebibytes_are_cut(spark):
    noise = np.random.default_rng(1).integers(97, 123, (17 << 20) + 500, np.uint8).tobytes().decode()
    long = noise[: 17 << 20] + noise[1000:1400]
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame([(1, long)], "doc_id long, text string")).collect()}
    assert [(x.start, x.end) for x in found[1].spans] == [(17 << 20, (17 << 20) + 400)]


def test_pieces_of_a_text_hold_every_window(monkeypatch):
    text = "".join(random.Random(1).choices("abc", k=2000)).encode()
    whole = {(s + k, g) for _, s, n, g, _ in zip(*(x.tolist() for x in repeats.segments_of([text])), strict=True) for k in range(n)}
    monkeypatch.setattr(repeats, "PIECE_BYTES", 150)
    cut = [(s + k, g) for _, s, n, g, _ in zip(*(x.tolist() for x in repeats.segments_of_pieces([text])), strict=True) for k in range(n)]
    assert len(cut) == len(whole) == 1901 and set(cut) == whole


LINES = ["".join(random.Random(k).choices("ABCDEFabcdef0123456789+/", k=64)) for k in range(20)]


@pytest.mark.parametrize("key", [
    "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *LINES, "-----END RSA PRIVATE KEY-----"]),
    "\n".join(["-----BEGIN RSA PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00", "", *LINES, "-----END RSA PRIVATE KEY-----"]),
    "\\n".join(["-----BEGIN PRIVATE KEY-----", *LINES, "-----END PRIVATE KEY-----"]),
    "\r\n".join(["-----BEGIN PRIVATE KEY-----", *LINES]),
])
def test_nothing_of_a_private_key_is_left(spark, key):
    docs = spark.createDataFrame([(1, f"My key:\n{key}\nand so on.")], "doc_id long, text string")
    text = secrets.redact_secrets(docs).first().text
    assert text.split() == ["My", "key:", "[REDACTED]", "and", "so", "on."]
