"""Benchmark items in documents, against plain edit distance.  All items and documents are made up."""

import random
import tracemalloc

import numpy as np
import pytest

from tillroll.llm import decontamination as dc

ITEMS = {
    "code": "def add(a, b):\n    # sum\n    return a + b\n\nprint(add(2, 3))",
    "arithmetic": "Question: what is 12 + 30 - (4 * 5)?  Answer: 22.",
    "choice": "Which of these is a bird?\n(A) trout; (B) finch; (C) newt; (D) otter.",
    "prose": "The old mill stood by the river, and every evening its keeper lit a lamp in the window.",
    "digits": "1234567890" * 30,
}


def least_edits(item, text):
    """Plain edit distance of the whole item to the nearest part of the text."""
    row = np.zeros(len(text) + 1, int)
    other = np.frombuffer(text, np.uint8)
    for k, letter in enumerate(item, 1):
        step = np.minimum(row[:-1] + (other != letter), row[1:] + 1)
        row = np.append(k, step)
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return int(row.min())


def found(spark, docs, items):
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): (r.edits, r.end) for r in dc.find_items(docs, items).collect()}


def test_exact_copies_are_found_without_edits(spark):
    docs = [f"Some words before, é: {x}; and after" for x in ITEMS.values()]
    places = {(k, k): (0, len(docs[k][: docs[k].index(x) + len(x.rstrip(".?)"))].encode())) for k, x in enumerate(ITEMS.values())}
    assert found(spark, docs, ITEMS.values()) == places


def test_no_match_over_two_documents(spark):
    item = ITEMS["prose"]
    assert found(spark, [f"before {item[:45]}", f"{item[45:]} after", item[:60], "x"], [item]) == {}


@pytest.mark.parametrize("name", ITEMS)
def test_edited_copies_match_plain_edit_distance(name):
    pick, item = random.Random(name), dc.plain_bytes(ITEMS[name])[0].rstrip()
    index = dc.ItemIndex(((1, item),))
    budget, outcomes = int(index.budget[0]), set()
    for edits in [*range(3 * budget + 3)] * 4:
        copy = list(item.decode())
        for _ in range(edits):
            at = pick.randrange(1, len(copy) - 1)
            copy[at : at + pick.randrange(2)] = pick.choice(["", "q", "z"])
        text = dc.plain_bytes("some words before " + "".join(copy) + " and some after")[0]
        wanted = least_edits(item, text)
        least = min((x for _, _, x in index.search(text)), default=None)
        assert least == (wanted if wanted <= budget else None)
        outcomes.add(wanted <= budget)
    assert outcomes == {True, False}


def test_memory_stays_small_for_repeated_text():
    index = dc.ItemIndex(((1, b"1234567890" * 100), (2, b"7" * 500)))
    text = b"1234567890" * 20_000
    tracemalloc.start()
    matches = {(item, edits) for item, _, edits in index.search(text)}
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (0, 0) in matches and {item for item, _ in matches} == {0} and peak < 300 << 20
