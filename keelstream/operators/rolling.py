"""Per-row running results per key: one output row for every input row.

All of these follow a key's rows in an explicit order (``order``), because
the result depends on what arrived before.  They run on the bucketed scan in
``keelstream.operators.scan``, so a key with most of the rows is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.operators.scan import Running, running


def rolling_max(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str = "temp",
                first_cols: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Running maximum of ``value``; ``first_cols`` keep the key's first row's values."""
    first = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                     *[F.col(c).alias(f"_v{i}") for i, c in enumerate(first_cols)])
    r = running(df, keys, order, bucket, [Running("max", value, "_max"), Running("min", first, "_first")])
    firsts = {c: F.col(f"_first._v{i}") for i, c in enumerate(first_cols)}
    return r.withColumns({value: F.col("_max"), **firsts}).drop("_max", "_first")


def rolling_max_by(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str = "temp",
                   carry: tuple[str, ...] = ("ts", "temp")) -> DataFrame:
    """The whole row holding the running maximum of ``value``; the earliest wins a tie.

    The maximum is taken over ``(value, reversed order)``, so among equal values
    the earliest row compares highest.  ``carry`` are the columns taken from it.
    """
    reversed_order = []
    for c in order:
        col = F.col(c)
        dtype = dict(df.dtypes)[c]
        key = F.unix_micros(col) if dtype.startswith("timestamp") else col
        reversed_order.append((-key).alias(f"_r_{c}"))
    best = F.struct(F.col(value).alias("_v"), *reversed_order, *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    r = running(df, keys, order, bucket, [Running("max", best, "_best")])
    return r.withColumns({c: F.col(f"_best._c{i}") for i, c in enumerate(carry)}).drop("_best")


def rolling_reduce(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                   value: str = "temp") -> DataFrame:
    """Running maximum of ``value``, every other column from the current row."""
    r = running(df, keys, order, bucket, [Running("max", value, "_max")])
    return r.withColumn(value, F.col("_max")).drop("_max")


def running_count_max(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str = "temp",
                      peers: bool = False) -> DataFrame:
    """Add ``cnt`` and ``max_<value>``: rows so far and their maximum.

    ``peers`` counts rows with an equal order value together (a RANGE frame).
    """
    return running(df, keys, order, bucket,
                   [Running("count", F.lit(1), "cnt"), Running("max", value, f"max_{value}")], peers=peers)


def occurrence_number(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                      name: str = "n") -> DataFrame:
    """``name`` = 1 + the number of earlier rows with the same key."""
    return running(df, keys, order, bucket, [Running("count", F.lit(1), name)])


def previous_value(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str = "temp",
                   name: str = "prev_temp") -> DataFrame:
    """``name`` = ``value`` of the key's previous row, null on its first row."""
    return running(df, keys, order, bucket, [Running("prev", value, name)])


def jump_alerts(df: DataFrame, keys: list[str], order: list[str], bucket: Column, limit: float = 10.0,
                value: str = "temp") -> DataFrame:
    """Rows whose ``value`` differs from the key's previous one by more than ``limit``."""
    p = previous_value(df, keys, order, bucket, value, "prev_temp")
    return p.where(F.col("prev_temp").isNotNull() & (F.abs(F.col(value) - F.col("prev_temp")) > F.lit(limit)))


def changelog(df: DataFrame, keys: list[str], order: list[str], bucket: Column, aggs: list[Running]) -> DataFrame:
    """Each key's running aggregates as retractions and additions, ``is_add`` telling which.

    A key's first row adds its result; a row that changes the result retracts
    the whole old one and adds the new; a row that leaves it equal emits
    nothing.  ``aggs`` may be any counts, sums, maxima and minima.
    """
    now = [Running(a.kind, a.expr, f"_now_{a.name}") for a in aggs]
    was = [Running(a.kind, a.expr, f"_was_{a.name}", before=True) for a in aggs]
    r = running(df, keys, order, bucket, [*now, *was, Running("count", F.lit(1), "_nth")])

    def change(is_add: bool, state: str) -> Column:
        return F.struct(F.lit(is_add).alias("is_add"), *[F.col(f"_{state}_{a.name}").alias(a.name) for a in aggs])

    first = F.col("_nth") == 1
    equal = F.lit(True)
    for a in aggs:
        equal = equal & F.col(f"_now_{a.name}").eqNullSafe(F.col(f"_was_{a.name}"))
    changes = F.when(first, F.array(change(True, "now"))).otherwise(F.array(change(False, "was"), change(True, "now")))
    return r.where(first | ~equal).select(*df.columns, F.inline(changes))


def max_changelog(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str = "temp",
                  out: str = "max_temp") -> DataFrame:
    """The running maximum of ``value`` as a changelog."""
    return changelog(df, keys, order, bucket, [Running("max", value, out)])


def top_n_changelog(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str = "temp", n: int = 2,
                    before: DataFrame | None = None) -> DataFrame:
    """Each key's ``n`` highest values as retractions and additions: ``df``'s columns, rank, is_add and ``value``.

    A row emits a change for each rank whose value it moves, and for no other.  A value that comes in pushes the
    lowest of what it passes down: the second rank is the running maximum of what the first one gave up or refused,
    and so on, so each rank is one scan.  ``before`` holds the keys' ranks (keys, rank, ``value``) from earlier rows.
    """
    names = [c for c in df.columns if c != value]
    r = df.withColumn("_moved", F.col(value))
    if before is not None:
        ranks = [F.max(F.when(F.col("rank") == k, F.col(value))).alias(f"_held{k}") for k in range(1, n + 1)]
        r = r.join(before.groupBy(*keys).agg(*ranks), keys, "left")
    changes = []
    for k in range(1, n + 1):
        r = running(r, keys, order, bucket, [Running("max", "_moved", f"_now{k}"), Running("max", "_moved", f"_was{k}", before=True)])
        if before is not None:
            r = r.withColumns({f"_{at}{k}": F.greatest(f"_{at}{k}", f"_held{k}") for at in ("now", "was")})
        now, was = F.col(f"_now{k}"), F.col(f"_was{k}")
        r = r.withColumn("_moved", F.when(was.isNotNull(), F.least("_moved", was)))
        row = lambda is_add, v, k=k: F.struct(F.lit(k).alias("rank"), F.lit(is_add).alias("is_add"), v.alias(value))
        changed = ~now.eqNullSafe(was)
        changes += [F.when(changed & was.isNotNull(), row(False, was)), F.when(changed, row(True, now))]
    return r.select(*names, F.inline(F.array_compact(F.array(*changes))))
