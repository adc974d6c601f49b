"""Display helpers of the dashboard: calendar parts, labels, money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(c) -> dict[str, Column]:
    """Year, month number, short month name (``Jan``) and ``yyyy-MM``."""
    d = _col(c)
    return {
        "year": F.year(d).cast("int"),
        "month_num": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMM"),
        "year_month": F.date_format(d, "yyyy-MM"),
    }


def holiday_label(c) -> Column:
    """``Holiday`` for true, ``Non-Holiday`` for false, ``Unknown`` for NULL."""
    b = _col(c)
    return (F.when(b.isNull(), F.lit("Unknown"))
            .when(b, F.lit("Holiday"))
            .otherwise(F.lit("Non-Holiday")))


# Magnitude units of the short number formats, largest first.
_UNITS = [(1e9, "B"), (1e6, "M"), (1e3, "K")]


def _short(v: Column, small: Column, prefix: str, null_text: str) -> Column:
    a = F.abs(v)
    expr = None
    for size, unit in _UNITS:
        text = F.concat(F.lit(prefix), F.regexp_replace(F.format_number(v / F.lit(size), 2), ",", ""),
                        F.lit(unit))
        expr = F.when(a >= F.lit(size), text) if expr is None else expr.when(a >= F.lit(size), text)
    return F.when(v.isNull(), F.lit(null_text)).otherwise(expr.otherwise(small))


def currency_short(c) -> Column:
    """Money as ``$`` and two decimals, scaled to K, M or B by magnitude.

    The unit is chosen before rounding (999999 gives ``$1000.00K``), the sign
    follows the ``$`` (``$-1.50K``) and NULL is ``$0``.
    """
    v = _col(c).cast("double")
    return _short(v, F.concat(F.lit("$"), F.format_number(v, 2)), "$", "$0")


def number_short(c) -> Column:
    """As :func:`currency_short` without ``$``; no decimals below 1000; NULL is ``0``."""
    v = _col(c).cast("double")
    return _short(v, F.format_number(v, 0), "", "0")


def currency_full(c) -> Column:
    """``$`` with thousands separators and two decimals; NULL is empty text."""
    return F.coalesce(F.concat(F.lit("$"), F.format_number(_col(c), 2)), F.lit(""))
