"""Licence notices as they stand in files: wrapped, commented, on one line, and in part."""

import re
import textwrap

from tillroll.llm import licences

#: Made-up surroundings of a notice.
BEFORE, AFTER = "Copyright (c) 2020 Some Person", "import something"


def scanned(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licences.scan_licences(rows).collect()}


def written(notice):
    lines = textwrap.wrap(re.sub(r"\s+", " ", notice), 70)
    yield f"{BEFORE}\n\n" + "\n".join(lines) + f"\n\n{AFTER}"
    yield f"# {BEFORE}\n#\n" + "\n".join(f"# {x}" for x in lines) + f"\n\n{AFTER}"
    yield f"/*\n * {BEFORE}\n *\n" + "\r\n".join(f" * {x}" for x in lines) + f"\n */\n{AFTER}"
    yield f"{BEFORE} " + " ".join(lines)


def test_notices_are_recognised_however_they_are_written(spark):
    texts = [(name, text) for name, notice in licences.NOTICES.items() for text in written(notice)]
    found = scanned(spark, [x for _, x in texts])
    assert [(name, found[k].licences) for k, (name, _) in enumerate(texts)] == [(name, [name]) for name, _ in texts]


def test_mentions_unknown_licences_and_order(spark):
    cases = {
        "Text.\nReleased under the MIT License.\nMore.": ["MIT"],
        "Licensed under the Apache License, Version 2.0. Copyright 2020 Someone.": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License version 3.": ["GPL-3.0"],
        "This project is licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is in the public domain.": ["public-domain"],
        "no terms": [], "": [], None: [],
        "Licensed under our own licence.": [],
        "See the GNU General Public License for more details.": [],
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.": [],
    }
    found = scanned(spark, cases)
    assert {x: found[k].licences for k, x in enumerate(cases)} == cases
    assert (found[1].n_unknown, found[8].n_unknown, found[0].n_unknown) == (1, 1, 0) and found[9].sentence_ids
    assert {r.n_unknown for k, r in found.items() if k in (5, 6, 7)} == {0}
