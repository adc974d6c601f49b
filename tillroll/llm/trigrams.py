"""Boolean trigram queries derived from regular expressions, and a block index that answers them.

Each regular expression is read for the literal texts that every match must
contain.  The result is a conjunction of factors; a factor is a set of
literals of which at least one occurs in any match.  A literal of three or
more bytes stands for the conjunction of its trigrams.  Letters are compared
in lower case, so a query can let through too much, never too little.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser as parser

import numpy as np

MAX_LITERALS = 64
MAX_CLASS = 4

Factor = frozenset[str]


def trigram_query(pattern: str) -> list[Factor]:
    """Factors that every match satisfies; empty when the pattern has no mandatory trigram."""
    exact, factors = _read(parser.parse(pattern))
    return factors + _usable(exact)


def _usable(literals: set[str] | None) -> list[Factor]:
    if literals and all(len(x) >= 3 for x in literals):
        return [frozenset(literals)]
    return []


def _class_literals(items: list) -> set[str] | None:
    """The characters of a small class in lower case, None for a large or negated one."""
    found: set[str] = set()
    for op, value in items:
        if op is ops.LITERAL and value < 128:
            found.add(chr(value).lower())
        elif op is ops.RANGE and value[1] < 128 and value[1] - value[0] < MAX_CLASS:
            found.update(chr(x).lower() for x in range(value[0], value[1] + 1))
        else:
            return None
    return found if len(found) <= MAX_CLASS else None


def _read_item(op: object, value: object) -> tuple[set[str] | None, list[Factor]]:
    """Every text an item can match (None when unbounded), and factors found within it."""
    if op is ops.LITERAL:
        return ({chr(value).lower()} if value < 128 else None), []
    if op is ops.IN:
        return _class_literals(value), []
    if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}, []
    if op is ops.SUBPATTERN:
        return _read(value[3])
    if op is ops.BRANCH:
        read = [_read(x) for x in value[1]]
        if all(exact is not None and not factors for exact, factors in read):
            return set().union(*(exact for exact, _ in read)), []
        choices = [factors + _usable(exact) for exact, factors in read]
        if all(choices):
            return None, [frozenset().union(*(max(x, key=lambda f: min(map(len, f))) for x in choices))]
        return None, []
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        least, most, inner = value
        exact, factors = _read(inner)
        if (least, most) == (0, 1) and exact is not None and not factors:
            return exact | {""}, []
        if least and (least, most) == (1, 1):
            return exact, factors
        return None, (factors + _usable(exact)) if least else []
    return None, []


def _read(sequence: object) -> tuple[set[str] | None, list[Factor]]:
    """Read items in order; ``run`` holds the literals that end at the current place."""
    run: set[str] = {""}
    factors: list[Factor] = []
    whole = True
    for op, value in sequence:
        exact, inner = _read_item(op, value)
        factors += inner
        if exact is not None and not inner and len(run) * len(exact) <= MAX_LITERALS:
            run = {a + b for a in run for b in exact}
        else:
            factors += _usable(run)
            run, whole = (exact if exact is not None and not inner else {""}), False
    if whole:
        return run, factors
    return None, factors + _usable(run)


def trigrams(literal: str) -> list[int]:
    data = literal.encode()
    return [data[i] | data[i + 1] << 8 | data[i + 2] << 16 for i in range(len(data) - 2)]


class TrigramIndex:
    """Postings of a block of texts for the trigrams that a set of queries names."""

    def __init__(self, wanted: np.ndarray, texts: list[str]) -> None:
        """``wanted``: a table of 2**24 flags, see :func:`wanted_trigrams`."""
        blocks = [x.encode("utf-8", "surrogatepass").lower() for x in texts]
        self.size = len(texts)
        data = np.frombuffer(b"\xff\xff".join([*blocks, b""]), np.uint8).astype(np.uint32)
        codes = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if len(data) > 2 else np.zeros(0, np.uint32)
        places = np.flatnonzero(wanted[codes])
        ends = np.cumsum([len(x) + 2 for x in blocks])
        keys = np.unique(codes[places].astype(np.uint64) << np.uint64(32) | np.searchsorted(ends, places, "right").astype(np.uint64))
        names, starts = np.unique(keys >> np.uint64(32), return_index=True)
        rows = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.postings = dict(zip(names.tolist(), np.split(rows, starts[1:]), strict=True)) if len(names) else {}

    def _with_literal(self, literal: str) -> np.ndarray:
        lists = sorted((self.postings.get(x, np.zeros(0, np.int64)) for x in set(trigrams(literal))), key=len)
        found = lists[0]
        for more in lists[1:]:
            found = np.intersect1d(found, more, assume_unique=True)
        return found

    def candidates(self, query: list[Factor]) -> list[int]:
        """Numbers of the texts that can match; all of them for an empty query."""
        if not query:
            return list(range(self.size))
        found: np.ndarray | None = None
        for factor in query:
            either = np.unique(np.concatenate([self._with_literal(x) for x in factor]))
            found = either if found is None else np.intersect1d(found, either, assume_unique=True)
        return found.tolist()


def wanted_trigrams(queries: list[list[Factor]]) -> np.ndarray:
    """Flags of the trigrams that any query names, by code."""
    wanted = np.zeros(1 << 24, bool)
    wanted[[code for query in queries for factor in query for literal in factor for code in trigrams(literal)]] = True
    return wanted
