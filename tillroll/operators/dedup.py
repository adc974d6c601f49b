"""Keep one row per key: the greatest by an ordering of columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   carry: list[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULL counting as one value): the row whose
    ``order`` columns are greatest, compared left to right with NULL lowest.

    This is a grouped ``max`` over a struct rather than a ``row_number``
    window: the aggregate is computed partially before the shuffle, so a key
    that repeats millions of times (a store re-sending its whole history)
    collapses on the map side instead of landing in one task.  Rows tied on
    every ordering column are identical in what is kept.
    """
    carry = [c for c in (carry or []) if c not in order and c not in keys]
    winner = F.max(F.struct(*[F.col(c) for c in order + carry])).alias("_winner")
    return (df.groupBy(*keys).agg(winner)
            .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in order + carry]))
