"""Scalar expressions: field splitting, number parsing, dates and exact integer ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_field(text, separator_regex: str, index: int) -> Column:
    """The ``index``-th piece (0-based) of ``text`` split on a regular expression; null when absent."""
    return F.get(F.split(_col(text), separator_regex, -1), index)


def prefix_before(text, separator: str) -> Column:
    """Text before the first ``separator``, or the whole value when it has none; null stays null."""
    return F.substring_index(_col(text), separator, 1)


def format_fields(template: str, *cols) -> Column:
    """printf-style label; null arguments are rendered as empty text rather than 'null'."""
    return F.format_string(template, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def parse_number(text, type_name: str, strict: bool = True) -> Column:
    """Text to a number. Strict parsing raises on bad text (ANSI cast); lenient gives null."""
    return _col(text).cast(type_name) if strict else _col(text).try_cast(type_name)


def year_of(date) -> Column:
    return F.year(_col(date))


def date_from_parts(year, month, day) -> Column:
    """Assemble a date from calendar-dimension columns."""
    return F.make_date(_col(year), _col(month), _col(day))


def parse_date(text) -> Column:
    return F.to_date(_col(text), "yyyy-MM-dd")


def days_between(start, end) -> Column:
    """Absolute number of days between two dates; the same day gives 0."""
    return F.abs(F.datediff(_col(end), _col(start))).cast("bigint")


def truncated_quotient(numerator, denominator) -> Column:
    """Integer division truncated toward zero (``-7 div 2 = -3``); null when either side is
    null or the denominator is zero."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den != 0, F.call_function("div", num, den))


def integer_ratio(numerator, denominator, scale: int = 1) -> Column:
    """``numerator * scale div denominator``, exact on integers and truncated toward zero."""
    return truncated_quotient(_col(numerator) * F.lit(scale), denominator)
