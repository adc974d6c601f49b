"""Scalar column expressions.  All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from tillroll.functions.parsing import (coerce_number, parse_date, parse_flag, parse_integer,
                                        parse_number, trim_text)
from tillroll.functions.keys import date_key, record_hash, version_key
from tillroll.functions.display import (calendar_parts, currency_full, currency_short,
                                        holiday_label, number_short)

__all__ = ["coerce_number", "parse_date", "parse_flag", "parse_integer", "parse_number",
           "trim_text", "date_key", "record_hash", "version_key", "calendar_parts",
           "currency_full", "currency_short", "holiday_label", "number_short"]
