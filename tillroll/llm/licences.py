"""Recognise licences from the order of known licence sentences.

A text is cut into sentences, each is normalised, and known ones are replaced
by identifiers.  Ordered rules then look for sequences of identifiers; what a
rule has matched is taken out before the next rule looks, so a full notice is
not also reported as a mention.  The published notices below are cut and
normalised by the same expressions as the texts, so wrapping, comment signs and
punctuation do not matter.  Only texts with a licence word are cut at all, and
only sentences with one are compared.

A null or empty text has no licence.  Repeated rows are scanned one by one.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A compared sentence has at least one of these.
LICENCE_WORDS = ("licen", "copyright", "warrant", "redistribut", "permission", "public domain", "liable")

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
"""

#: Published notices; those that hold another one come first.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
""",
    "BSD-3-Clause": _BSD_GRANT + """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
""",
    "BSD-2-Clause": _BSD_GRANT,
    "GPL-3.0-or-later": _GPL.format(3),
    "GPL-2.0-or-later": _GPL.format(2),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
""",
}

#: How a licence is called after "licensed under" and the like.
LICENCE_NAMES = {
    "MIT": ("the MIT License", "MIT", "the MIT licence"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "GPL-3.0": ("the GNU General Public License version 3", "the GNU General Public License v3.0", "the GPLv3"),
    "GPL-2.0": ("the GNU General Public License version 2", "the GNU General Public License v2.0", "the GPLv2"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
UNDER = ("released", "licensed", "distributed", "available")
OTHER_MENTIONS = {"public-domain": ("This work is in the public domain.",)}

COMMENT_SIGNS = r"(?m)^[ \t]*(?:[#*;%]+|//+|/\*+|--+)[ \t]*"
#: Sentences end at punctuation, an empty line or a numbered line, and before the openings of notices and mentions.
SENTENCE_ENDS = (r"(?<=[.;:!?])\s+|\n\s*\n|\s+(?=[1-9][.)]\s)|"
                 r"\s+(?=(?i:" + "|".join((
                     "permission (?:is hereby|to use)", "redistributions? (?:and|of|in)", "the above copyright", "unless required", "neither the name",
                     "this (?:program|source code form|work|software) is", f"(?:{'|'.join(UNDER)}) under")).replace(" ", r"\s+") + r")\b)")


def _normalised(sentence: Column) -> Column:
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])\.", " ")
    return F.trim(F.regexp_replace(words, " +", " "))


def licence_sentences(text: Column) -> Column:
    """The normalised sentences of a text that have a licence word."""
    has_word = "(?i)" + "|".join(LICENCE_WORDS)
    cut = F.filter(F.split(F.regexp_replace(text, COMMENT_SIGNS, ""), SENTENCE_ENDS), lambda x: x.rlike(has_word))
    return F.when(text.rlike(has_word), F.transform(cut, _normalised)).otherwise(F.array().cast("array<string>"))


@lru_cache(maxsize=2)
def known_sentences(spark: SparkSession) -> tuple[dict[str, str], tuple[tuple[str, tuple[str, ...]], ...]]:
    """Identifiers of the known sentences, and the ordered rules: licences and their sequences of identifiers.

    Whole notices come first, then a notice's opening sentence, then mentions.
    """
    mentions = [(name, f"{verb} under {called}.") for name, names in LICENCE_NAMES.items() for called in names for verb in UNDER]
    mentions += [(name, text) for name, texts in OTHER_MENTIONS.items() for text in texts]
    texts = [*NOTICES.items(), *mentions]
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "k int, text string").select("k", licence_sentences(F.col("text")).alias("found"))
    cut = {r.k: r.found for r in rows.collect()}
    sentences: dict[str, str] = {}
    for k, (name, _) in enumerate(texts):
        for place, sentence in enumerate(cut[k], 1):
            sentences.setdefault(sentence, f"{name}:{place}" if k < len(NOTICES) else f"{name}:named")
    rules = [(name, tuple(sentences[x] for x in cut[k])) for k, (name, _) in enumerate(texts) if cut[k]]
    openings = [(name, ids[:1]) for name, ids in rules[: len(NOTICES)] if name != "BSD-2-Clause"]
    return sentences, tuple(dict.fromkeys(rules[: len(NOTICES)] + openings + rules[len(NOTICES) :]))


def _as_sequence(identifiers: Column) -> Column:
    return F.array_join(F.transform(identifiers, lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document.

    ``licences``: names in the order of the rules, each once;
    ``sentence_ids``: identifiers of the known sentences in text order;
    ``n_unknown``: other sentences that name a licence or copyright.
    """
    sentences, rules = known_sentences(docs.sparkSession)
    known = F.create_map(*(F.lit(x) for pair in sentences.items() for x in pair))
    order = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{x}>" for x in ids)).alias("ids")) for name, ids in rules))
    none = F.array().cast("array<string>")
    named = docs.select(id_col, licence_sentences(F.coalesce(F.col(text_col), F.lit(""))).alias("sentences"))
    found = named.select(id_col, F.transform("sentences", lambda x: F.struct(x.alias("text"), F.try_element_at(known, x).alias("id"))).alias("found"))

    def look(state: Column, rule: Column) -> Column:
        after = F.replace(state["left"], rule["ids"], F.lit("|"))
        return F.when(F.contains(state["left"], rule["ids"]), F.struct(after.alias("left"), F.array_append(state["names"], rule["name"]).alias("names"))).otherwise(state)

    ids = F.transform(F.filter("found", lambda x: x["id"].isNotNull()), lambda x: x["id"])
    start = F.struct(_as_sequence(F.col("sentence_ids")).alias("left"), none.alias("names"))
    unknown = F.filter("found", lambda x: x["id"].isNull() & x["text"].rlike("licen[cs]e|copyright"))
    licences = F.when(F.size("sentence_ids") > 0, F.array_distinct(F.aggregate(order, start, look, lambda x: x["names"]))).otherwise(none)
    return found.select(id_col, ids.alias("sentence_ids"), F.size(unknown).cast("long").alias("n_unknown")).select(
        id_col, licences.alias("licences"), "sentence_ids", "n_unknown")


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document states."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
