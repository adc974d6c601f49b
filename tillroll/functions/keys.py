"""Keys and digests of the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """Date to the integer ``yyyymmdd`` (2010-02-05 gives 20100205)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def record_hash(cols, sep: str = "|") -> Column:
    """Lower-case MD5 hex of the columns' text, ``sep``-separated.

    A NULL field contributes empty text, so the digest is never NULL and two
    rows share it exactly when every field is equal (NULL equal to NULL).
    Hash only exact types (integers, decimals, dates, text): the text of a
    double differs between engines.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def version_key(key_cols, run_ts: str | Column, sep: str = "|") -> Column:
    """Row id of a version: MD5 of the key and the run time, given as text or as a timestamp column.

    The run time is written ``yyyy-MM-dd HH:mm:ss.SSSSSS``.  Any NULL key part
    makes the id NULL, so rows with unparseable keys have no id.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz") if isinstance(run_ts, str) else run_ts
    ts_text = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    parts = []
    for c in key_cols:
        parts += [_col(c).cast("string"), F.lit(sep)]
    return F.md5(F.concat(*parts, ts_text))
