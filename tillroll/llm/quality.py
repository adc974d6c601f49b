"""Keep or reject documents by quality rules, cheapest rejection first.

Rules are expressions over measures of a text.  Each rule's cost and
selectivity are estimated on the first ``sample_rows`` documents, and the
rules are ordered by rejections per second.  The verdict is a CASE expression,
so a document that one rule rejects is not measured for the next.  The order
changes only the cost: a document is kept if no rule rejects it.

Words are runs of characters other than the ASCII white space.  A null or
empty text has no words and is rejected.  Repeated rows are judged one by one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")


def _covered(starts: Column) -> Column:
    """Number of places covered by windows at the given ascending starts."""
    first = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    step = lambda done, start: F.struct(
        (done["total"] + start + WINDOW - F.greatest(start, done["end"])).alias("total"), (start + WINDOW).alias("end"))
    return F.aggregate(starts, first, step, lambda done: done["total"])


def _repeated_starts(windows: Column) -> Column:
    """Ascending starts of windows whose value occurs twice or more."""
    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("value"), i.alias("start"))))
    same = lambda rows, x, i: F.coalesce(F.get(rows, i)["value"] == x["value"], F.lit(False))
    twice = lambda rows: F.filter(rows, lambda x, i: same(rows, x, i - 1) | same(rows, x, i + 1))
    return F.sort_array(F.transform(_let(ordered, twice), lambda x: x["start"]))


def _word_hashes(text: Column) -> Column:
    return F.transform(_words(text), lambda x: F.xxhash64(x))


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows of five words that occur twice or more, by 64-bit hashes of the windows."""
    def count(words: Column) -> Column:
        spans = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                            lambda i: F.xxhash64(F.slice(words, i + 1, WINDOW)))
        windows = F.when(F.size(words) >= WINDOW, spans).otherwise(F.array().cast("array<bigint>"))
        return _let(windows, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0)).otherwise(_covered(_repeated_starts(x))))

    return _let(hashes, count)


def _repeat_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


#: Measures of a text, each an expression over it and over the hashes of its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, hashes: F.size(hashes),
    "word_chars": lambda text, hashes: F.length(F.translate(text, WHITE_SPACE, "")),
    "n_symbols": lambda text, hashes: F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
    "n_dup_lines": lambda text, hashes: _repeat_lines(text),
    "n_repeat_words": lambda text, hashes: _repeat_words(hashes),
}


@dataclass(frozen=True)
class QualityRule:
    """``rejects`` takes a function from a measure's name to its column."""
    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    QualityRule("few_words", lambda m: m("n_words") < 10),
    QualityRule("repeated_passages", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words")),
)
#: The base rules, and limits that running prose in any language stays far from.
QUALITY_RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda m: 10 * m("n_symbols") > 3 * m("n_words")),
    QualityRule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words"))),
    QualityRule("repeated_lines", lambda m: 2 * m("n_dup_lines") > m("n_words")),
)


def _measure_of(text_col: str) -> Callable[[str], Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return lambda name: MEASURES[name](text, _word_hashes(text)).cast("long")


def order_rules(docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES, text_col: str = "text",
                sample_rows: int = 1000) -> list[QualityRule]:
    """The rules by rejections per second on the first ``sample_rows`` documents."""
    def tried(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rows = docs.select(rejects.alias("rejects")).limit(sample_rows).collect()
        return time.perf_counter() - began, sum(bool(x.rejects) for x in rows)

    reading = F.length(text_col) < 0
    tried(reading)
    least = tried(reading)[0]
    gain = {}
    for rule in rules:
        seconds, rejected = tried(rule.rejects(_measure_of(text_col)))
        gain[rule.name] = rejected / max(seconds - least, 1e-3)
    return sorted(rules, key=lambda x: -gain[x.name])


def verdict(rules: Sequence[QualityRule], measure: Callable[[str], Column]) -> Column:
    """True if no rule rejects; later rules are evaluated only for documents that earlier ones pass."""
    cases = F.when(F.lit(False), False)
    for rule in rules:
        cases = cases.when(rule.rejects(measure), False)
    return cases.otherwise(True)


def keep_good(docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return docs.where(verdict(order_rules(docs, rules, text_col), _measure_of(text_col)))


def judge(docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, measures, ``base_failed`` and ``kept``."""
    ordered = order_rules(docs, rules, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.select(F.col(id_col), text.alias("text"), _word_hashes(text).alias("hashes"))
    measured = hashed.select(id_col, *(of(F.col("text"), F.col("hashes")).cast("long").alias(name) for name, of in MEASURES.items()))
    return measured.withColumns({"base_failed": ~verdict(BASE_RULES, F.col), "kept": verdict([*ordered, *BASE_RULES], F.col)})


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"))
