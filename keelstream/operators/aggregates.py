"""Grouped results: one row per key, combined map-side before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_per_key(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def min_max_per_key(df: DataFrame, keys: list[str], value: str = "temp") -> DataFrame:
    """``min_<value>`` and ``max_<value>`` per key."""
    return df.groupBy(*keys).agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"))


def max_per_key(df: DataFrame, keys: list[str], value: str = "temp", name: str | None = None) -> DataFrame:
    """Largest ``value`` per key."""
    return df.groupBy(*keys).agg(F.max(value).alias(name or f"max_{value}"))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Per key, ``carry`` columns of its first row in ``order``.

    The minimum of ``(order..., carry...)`` is an ordinary aggregate, so each
    task keeps one candidate per key before the shuffle.
    """
    first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                           *[F.col(c).alias(f"_v{i}") for i, c in enumerate(carry)])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first._v{i}").alias(c) for i, c in enumerate(carry)])


def top_n_per_key(df: DataFrame, keys: list[str], value: str = "temp", n: int = 2,
                  tiebreak: list[str] | None = None, rank: str = "rank") -> DataFrame:
    """The ``n`` highest values per key with their rank, one row per input row.

    ``row_number() <= n`` is planned as a window group limit, which keeps at
    most ``n`` rows per key in each task before the shuffle.
    """
    order = [F.col(value).desc(), *[F.col(c) for c in (tiebreak or [])]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.select(*keys, value, *(tiebreak or []))
            .withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= n)
            .select(*keys, value, F.col(rank).cast("int").alias(rank)))
