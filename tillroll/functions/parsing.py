"""Parsing of raw text fields.

Numbers are parsed leniently (bad text becomes NULL) and rounded half away
from zero to the target scale; dates are parsed strictly, so a malformed date
fails the job instead of silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c, scale: int = 0, precision: int = 18) -> Column:
    """Text to ``decimal(precision, scale)``, NULL when not numeric.

    The text is first read at the widest precision so that ``24924.50``
    rounds to 24925 and ``-2.5`` to -3 (half away from zero) before being
    narrowed; values that do not fit the target type are NULL too.
    """
    wide = _col(c).try_cast(f"decimal(38,{scale})")
    return wide.try_cast(f"decimal({precision},{scale})")


def parse_integer(c) -> Column:
    """Text to a rounded ``bigint``; ``07`` is 7 and ``123456.0`` is 123456."""
    return parse_number(c, 0, 38).try_cast("bigint")


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date.  NULL stays NULL; any other unparseable text raises, whatever the session's settings."""
    text = _col(c)
    junk = F.raise_error(F.concat(F.lit("not a date: "), text)).cast("date")
    return F.when(text.isNotNull(), F.coalesce(F.try_to_date(text, fmt), junk))


def parse_flag(c) -> Column:
    """True exactly when the upper-cased text is ``TRUE``; never NULL.

    The text is not trimmed, so `` TRUE`` is false, as are ``1`` and NULL.
    """
    return F.coalesce(F.upper(_col(c)) == F.lit("TRUE"), F.lit(False))


def trim_text(c) -> Column:
    """Remove leading and trailing spaces, keeping case and inner text."""
    return F.trim(_col(c))


def coerce_number(c, scale: int = 7) -> Column:
    """Any value to ``decimal(18, scale)``; junk and ``NaN`` become NULL."""
    return _col(c).try_cast(f"decimal(18,{scale})")
