"""Row filters and projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_fields(df: DataFrame, fields: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keep chosen columns, optionally renaming them (``{source: target}``)."""
    if isinstance(fields, Mapping):
        return df.select(*[F.col(s).alias(t) for s, t in fields.items()])
    return df.select(*fields)


def drop_blank_lines(df: DataFrame, col: str = "line", cleaned: Column | None = None) -> DataFrame:
    """Drop rows whose (optionally cleaned) line is empty."""
    value = cleaned if cleaned is not None else F.col(col)
    return df.where(value != "")


def drop_header_rows(df: DataFrame, headers: Sequence[str], col: str = "line",
                     cleaned: Column | None = None) -> DataFrame:
    """Drop every row equal to a known header, wherever it occurs in a file."""
    value = cleaned if cleaned is not None else F.col(col)
    return df.where(~value.isin(list(headers)))


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows whose column equals ``value``; nulls are kept."""
    return df.where(F.col(col).isNull() | (F.col(col) != F.lit(value)))


def having(df: DataFrame, condition: Column) -> DataFrame:
    """Filter groups after aggregation."""
    return df.where(condition)
