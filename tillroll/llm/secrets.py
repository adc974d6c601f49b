"""Find and redact secrets in texts with trigram-indexed rules.

Every block of documents gets an inverted index of the trigrams that the
rules need.  A rule's Boolean trigram query intersects postings, and only the
remaining documents are searched with its regular expression; a rule without
mandatory trigrams searches every document.  Blocks are independent, so the
scan needs no shuffle and a lost task is simply run again.

A null text counts as empty.  Repeated rows are scanned one by one.  Offsets
are code points, the end exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import map_slices, texts_of
from tillroll.llm.trigrams import TrigramIndex, trigram_query, wanted_trigrams


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; ``group`` of a match must have ``min_length`` characters."""
    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


#: A key up to its closing line, or as far as lines of a key follow.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
               r"(?:(?s:.{0,16384}?)-----END [A-Z ]*PRIVATE KEY-----|(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{16,})*)")

#: Assigned credentials, access key ids and hexadecimal keys; then formats of well-known services.
SECRET_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 24),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@lru_cache(maxsize=4)
def _prepared(rules: tuple[SecretRule, ...]) -> tuple:
    queries = [trigram_query(x.pattern) for x in rules]
    return [re.compile(x.pattern, re.ASCII) for x in rules], queries, wanted_trigrams(queries)


def find_spans(texts: list[str], rules: tuple[SecretRule, ...]) -> list[list[tuple[str, int, int]]]:
    """Spans of each text by start, then by the order of the rules."""
    patterns, queries, wanted = _prepared(rules)
    index = TrigramIndex(wanted, texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k, rule in enumerate(rules):
        for row in index.candidates(queries[k]):
            found[row] += [(m.start(), k, m.end()) for m in patterns[k].finditer(texts[row])
                           if m.end(rule.group) - m.start(rule.group) >= rule.min_length]
    return [[(rules[k].kind, start, end) for start, k, end in sorted(spans)] for spans in found]


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end)."""
    def scan(batch: pa.RecordBatch) -> dict:
        spans = find_spans(texts_of(batch, text_col), rules)
        return {id_col: batch.column(id_col), "spans": [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in row] for row in spans]}

    source = docs.select(id_col, text_col)
    return map_slices(source, scan, T.StructType([source.schema[id_col], T.StructField("spans", SPANS)]))


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES, text_col: str = "text",
                   mask: str = "[REDACTED]") -> DataFrame:
    """The same rows and columns, with each span of a secret replaced by ``mask``; null texts stay null."""
    def hide(text: str, spans: list[tuple[str, int, int]]) -> str:
        kept, at = [], 0
        for _, start, end in spans:
            if start >= at:
                kept += [text[at:start], mask]
            at = max(at, end)
        return "".join(kept) + text[at:]

    def redact(batch: pa.RecordBatch) -> dict:
        texts = texts_of(batch, text_col)
        hidden = [hide(*x) if x[1] else x[0] for x in zip(texts, find_spans(texts, rules), strict=True)]
        hidden = [None if null else x for x, null in zip(hidden, batch.column(text_col).is_null().to_pylist(), strict=True)]
        return {name: batch.column(name) for name in batch.schema.names} | {text_col: hidden}

    return map_slices(docs, redact, docs.schema)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and digests of the secrets in each document, with all spans as text."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(as_text(F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"))
