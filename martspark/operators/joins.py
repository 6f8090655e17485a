"""Joins: plain inner joins, dimension lookups with one row per key, role and star joins.

Dimension lookups follow two rules that keep them right and fast at scale:

* a dimension key delivered twice never multiplies facts: the dimension is first reduced to
  one row per key, chosen by a caller-given ordering (greatest first, null lowest);
* a dimension is broadcast only after its estimated size has been checked against a bound;
  beyond the bound the join is left to a shuffle join, where adaptive execution splits
  skewed fact partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A dimension is broadcast when its key and looked-up attributes take at most this many bytes.
DEFAULT_BROADCAST_BYTES = 64 << 20
# Bytes of a row and of a text value, for estimating a table's size from its rows.
_ROW_BYTES, _TEXT_BYTES = 16, 64


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def sized_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                    size_source: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` unchanged.

    ``size_source`` may name the stored rows that ``df`` was reduced from: reducing never adds
    rows, and counting a stored table reads only the Parquet footers. Without it ``df`` itself
    is counted. Each task sends one number.
    """
    if max_bytes <= 0:
        return df
    width = _ROW_BYTES + sum(_TEXT_BYTES if f.dataType.typeName() == "string" else 8 for f in df.schema.fields)
    rows = (df if size_source is None else size_source).count()
    return F.broadcast(df) if rows * width <= max_bytes else df


def one_per_key(df: DataFrame, keys, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns, compared left to right in
    binary order with null lowest. ``carry`` columns are taken from the same row and break any
    remaining tie, so the choice never depends on partitioning.

    Implemented as ``max(struct(...))`` per key, which aggregates partially before the shuffle,
    so a hot key costs one row per map task rather than one task holding all its rows.
    """
    keys = _names(keys)
    order = list(order)
    rest = [c for c in carry if c not in order and c not in keys]
    picked = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_pick")
    return (df.groupBy(*keys).agg(picked)
              .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in order + rest]))


def inner_join(child: DataFrame, parent: DataFrame, on) -> DataFrame:
    """One row per matching (child, parent) pair. Orphans and childless parents vanish;
    duplicate children stay; null keys never match."""
    return child.join(parent, on=on, how="inner")


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                attrs: Sequence[str], max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                prefix: str = "", size_source: DataFrame | None = None,
                keep_unmatched: bool = False) -> DataFrame:
    """Append dimension attributes to each fact row whose key matches.

    ``dim`` must already hold one row per ``dim_key`` (see :func:`one_per_key`), so the
    join never adds rows. Unmatched facts vanish, or get null attributes with
    ``keep_unmatched``. Attributes may be renamed with ``prefix``.

    ``size_source`` may name the stored rows ``dim`` was reduced from: reducing never adds
    rows, so counting them bounds ``dim`` without computing the reduction twice.
    """
    side = dim.select(F.col(dim_key).alias("_lk"),
                      *[F.col(a).alias(prefix + a) for a in attrs])
    side = sized_broadcast(side, max_broadcast_bytes, size_source)
    how = "left" if keep_unmatched else "inner"
    return fact.join(side, fact[fact_key] == side["_lk"], how).drop("_lk")


def as_of_join(fact: DataFrame, periods: DataFrame, key: str, day: str, start: str,
               attrs: Sequence[str], max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
               size_source: DataFrame | None = None) -> DataFrame:
    """Append to each fact row the attributes of the latest period of its ``key`` that began on
    or before its ``day``; null where no period had begun, or the key or day is null.

    ``periods`` must hold one row per key and ``start``. Each period lasts until the next one of
    its key starts, so at most one fits a day and no fact row is lost or multiplied. Only the
    periods are sorted; the facts meet them in an ordinary join on the key.
    """
    until = F.lead(start).over(Window.partitionBy(key).orderBy(start))
    side = periods.where(F.col(start).isNotNull()).select(
        F.col(key).alias("_ak"), F.col(start).alias("_from"), until.alias("_until"), *attrs)
    side = sized_broadcast(side, max_broadcast_bytes, size_source)
    begun = (fact[key] == side["_ak"]) & (fact[day] >= side["_from"])
    lasts = side["_until"].isNull() | (fact[day] < side["_until"])
    return fact.join(side, begun & lasts, "left").drop("_ak", "_from", "_until")


def role_join(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str],
              attrs: Sequence[str], max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join one dimension several times under different roles.

    ``roles`` maps an output prefix to the fact's foreign key, for example
    ``{"start_": "start_date_id", "end_": "end_date_id"}``; each role's attributes come out
    prefixed. A fact must match every role.
    """
    out = fact
    for prefix, fact_key in roles.items():
        out = lookup_join(out, dim, fact_key, dim_key, attrs, max_broadcast_bytes, prefix)
    return out


def star_join(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Sequence[str], str]],
              max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Chain lookups on different foreign keys in one plan.

    Each lookup is ``(dim, fact_key, dim_key, attrs, prefix)``. A fact must match all of them.
    """
    out = fact
    for dim, fact_key, dim_key, attrs, prefix in lookups:
        out = lookup_join(out, dim, fact_key, dim_key, attrs, max_broadcast_bytes, prefix)
    return out


def semi_join(fact: DataFrame, keys: DataFrame, fact_key: str, key: str,
              max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
              size_source: DataFrame | None = None) -> DataFrame:
    """Keep fact rows whose key exists in ``keys``; never adds or multiplies rows.
    ``size_source`` bounds ``keys`` by the stored rows it was derived from (see
    :func:`lookup_join`)."""
    side = sized_broadcast(keys.select(F.col(key).alias("_sk")), max_broadcast_bytes, size_source)
    return fact.join(side, fact[fact_key] == side["_sk"], "left_semi")

