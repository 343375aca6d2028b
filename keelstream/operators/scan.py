"""Running aggregates per key that stay parallel when one key holds most rows.

A running count, maximum or previous value per key needs the key's rows in
order.  ``Window.partitionBy(key)`` would sort a hot key's rows in one task,
so the scan splits the order into buckets instead:

1. Rows get a bucket that never decreases along the order (for example the
   arrival time floored to a width).  A window over ``(key, bucket)`` gives
   each row its aggregate *within* the bucket; each bucket is its own task.
2. A grouped aggregate gives each ``(key, bucket)`` its total, combined
   map-side, so the hot key costs no more than any other.
3. Windows over that small table of totals give each bucket the aggregate
   of all earlier buckets of its key (its *carry*), in two levels (buckets
   within a super-bucket, then super-buckets), so no task scans all of a
   key's buckets.
4. Joining the carry back and combining it with the local value gives the
   exact running aggregate.

The totals table has one row per key and bucket, so it is small next to the
rows; adaptive execution broadcasts it when its measured size allows and
shuffles it otherwise.  Any bucket width gives the same result; the width
only sets how many rows one task sorts.

A key whose rows all lie in one bucket (``WHOLE_KEY``) has nothing to carry, so
only the other keys' rows are read for the totals.  If there are none, the scan
is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket, summed over all keys: a bound on what one task sorts for a hot key, and the
# divisor of the row count giving the number of buckets a key's carry window runs over.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Session setting that overrides the default.
ROWS_PER_BUCKET_CONF = "keelstream.scan.rowsPerBucket"
# Rows per bucket of a scan without keys: its carry has one row per bucket, so small ones cost nothing.
ROWS_PER_SHARED_BUCKET = 250_000
# Rows from which the busy keys are estimated.
SAMPLED_ROWS = 1_000_000
# The narrowest bucket, in seconds.
MIN_BUCKET_SECONDS = 0.001

_KEY = "_scan_key"
_BUCKET = "_scan_bucket"
_SUPER = "_scan_super"
# Buckets per super-bucket in the two-level carry.
FANOUT = 1024
# The bucket of a key that isn't split into buckets.
WHOLE_KEY = -(1 << 63)
# Where a scan has put each row: its key and bucket. ``running(keep_place=True)`` leaves these columns in.
PLACE = [_KEY, _BUCKET]


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is count, sum, max, min or prev.

    ``before`` leaves the current row out (count, sum, max, min only).
    """

    kind: str
    expr: Column | str
    name: str
    before: bool = False

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def time_bucket(col: Column | str, width_seconds: float) -> Column:
    """Bucket of a timestamp: its epoch microseconds floored to ``width_seconds``."""
    c = F.col(col) if isinstance(col, str) else col
    width_us = max(1, int(round(width_seconds * 1_000_000)))
    return F.floor(F.unix_micros(c) / F.lit(width_us))


def seconds_bucket(col: Column | str, width_seconds: float) -> Column:
    """Bucket of whole epoch seconds (a bigint column) floored to ``width_seconds``."""
    c = F.col(col) if isinstance(col, str) else col
    width = max(1, int(round(width_seconds)))
    return F.floor(c / F.lit(width))


def bucket_seconds(df: DataFrame, time_col: str, rows_per_bucket: int | None = None, seconds: bool = False) -> float:
    """A bucket width that puts about ``rows_per_bucket`` rows of ``df`` in each bucket.

    The width follows the middle 98% of the times, so a few far-off clocks
    don't widen the buckets of all other rows.  One aggregate row reaches the
    driver.  Pass the raw input table, which is cheaper to count than a derived
    one.  ``rows_per_bucket`` defaults to the session's ``keelstream.scan.rowsPerBucket``.
    """
    rows = rows_per_bucket or int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))
    c = F.col(time_col)
    t = c.cast("double") if seconds else F.unix_micros(c) / F.lit(1_000_000.0)
    n, span = df.agg(F.count(c), F.percentile_approx(t, [0.01, 0.99])).first()
    if not n or span[1] <= span[0]:
        return 3600.0
    return max(MIN_BUCKET_SECONDS, (span[1] - span[0]) / 0.98 * rows / n)


def shared_buckets(table: DataFrame, time_col: str = "arrival") -> tuple[Column, int | None]:
    """Buckets of ``time_col`` for a scan over all rows of ``table``, and the tasks to deal them to.

    Both grow with the table, so what one task sorts doesn't.  A small table is left to the session's own number of tasks.
    """
    rows = min(ROWS_PER_SHARED_BUCKET, int(table.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET))))
    tasks = -(-table.count() // ROWS_PER_SHARED_BUCKET)
    return time_bucket(time_col, bucket_seconds(table, time_col, rows)), tasks if tasks > 4 else None


def busy_keys(key: str, table: DataFrame, typed: Callable[[DataFrame], DataFrame] | None = None) -> list:
    """The values of ``key`` that send more than a bucket's rows, null among them if it does.

    They are estimated from about ``SAMPLED_ROWS`` rows of ``table``, which ``typed`` turns into rows that have ``key``.
    There are at most two for each bucket that ``table`` fills.
    """
    rows = int(table.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))
    n = table.count()
    if n <= rows:
        return []
    share = min(1.0, SAMPLED_ROWS / n)
    part = table if share == 1.0 else table.sample(share, seed=0)
    counts = (typed(part) if typed else part).groupBy(key).count()
    return [r[0] for r in counts.where(F.col("count") > share * rows / 2).select(key).collect()]


def busy_key_bucket(bucket: Column, key: str, table: DataFrame, typed: Callable[[DataFrame], DataFrame] | None = None,
                    busy: list | None = None) -> Column:
    """``bucket`` for the ``busy_keys`` of ``table``; all rows of any other key are one bucket, ``WHOLE_KEY``.

    Most keys then have nothing to carry, however many buckets a busy key needs.  Which keys are busy only sets how many
    rows one task sorts, never a result.  ``busy`` names them if they are known.
    """
    busy = busy_keys(key, table, typed) if busy is None else busy
    if not busy:
        return F.lit(WHOLE_KEY)
    split = F.col(key).isNull() | F.col(key).isin([k for k in busy if k is not None])
    # Not even the first bucket of all may pass for WHOLE_KEY.
    return F.when(split, F.greatest(bucket, F.lit(WHOLE_KEY + 1))).otherwise(F.lit(WHOLE_KEY))


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    bucket: Column,
    aggs: list[Running],
    inclusive: bool = True,
    peers: bool = False,
    fanout: int = FANOUT,
    tasks: int | None = None,
    keep_place: bool = False,
    falling: bool = False,
) -> DataFrame:
    """Add one column per ``Running`` aggregate over each key's rows in ``order``.

    ``inclusive`` counts the current row; otherwise only earlier rows count.
    A ``Running`` with ``before=True`` leaves the current row out either way.
    ``peers`` makes rows with an equal (single) order value count together, as
    a SQL ``RANGE`` frame does; the bucket must then be a function of it.
    ``prev`` is always the value of the row just before, or null for a key's
    first row.  ``bucket`` must not decrease along ``order`` within a key, or
    not increase if ``falling``.
    ``fanout`` is the number of buckets per super-bucket of the carry.
    ``tasks`` is how many tasks the buckets are dealt to, if not the session's number.
    Rows with a null key are a key of their own: keys are compared as one
    struct, whose null fields equal each other, so the join needs no shuffle
    beyond the window's.
    ``keep_place`` leaves the columns ``PLACE`` in.  A further scan of the result
    by the same keys then takes its buckets from them, and needs no shuffle.
    """
    if peers and not inclusive:
        raise ValueError("peers frames are inclusive")
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    key = {_KEY: F.struct(*keys)} if keys else {}
    part = [*key, _BUCKET]
    d = df if _BUCKET in df.columns else df.withColumns({**key, _BUCKET: bucket})
    w = Window.partitionBy(*part).orderBy(*order_cols)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    if peers:
        w_incl = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w_incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if inclusive else w_before

    local, totals = {}, []
    order_struct = F.struct(*order_cols)
    for a in aggs:
        e = a.column()
        wl = w_before if a.before else w_incl
        if a.kind == "count":
            local[f"_l_{a.name}"] = F.count(e).over(wl)
            totals.append(F.count(e).alias(f"_t_{a.name}"))
        elif a.kind == "sum":
            local[f"_l_{a.name}"] = F.sum(e).over(wl)
            totals.append(F.sum(e).alias(f"_t_{a.name}"))
        elif a.kind in ("max", "min"):
            fn = F.max if a.kind == "max" else F.min
            local[f"_l_{a.name}"] = fn(e).over(wl)
            totals.append(fn(e).alias(f"_t_{a.name}"))
        elif a.kind == "prev":
            local[f"_l_{a.name}"] = F.lag(e).over(w)
            local[f"_f_{a.name}"] = F.row_number().over(w) == 1
            totals.append(F.max_by(e, order_struct).alias(f"_t_{a.name}"))
        else:
            raise ValueError(f"unknown running aggregate {a.kind!r}")

    with_local = (d.repartition(tasks, *part) if tasks else d).withColumns(local)
    per_bucket = d.where(~F.col(_BUCKET).eqNullSafe(F.lit(WHOLE_KEY))).groupBy(*part).agg(*totals)
    carried = _carry(per_bucket, [*key], aggs, fanout, falling)

    joined = with_local.join(carried, on=part, how="left")
    out = {}
    for a in aggs:
        lo, ca = F.col(f"_l_{a.name}"), F.col(f"_c_{a.name}")
        if a.kind == "count":
            out[a.name] = lo + F.coalesce(ca, F.lit(0))
        elif a.kind == "sum":
            out[a.name] = F.when(lo.isNull(), ca).when(ca.isNull(), lo).otherwise(lo + ca)
        elif a.kind == "max":
            out[a.name] = F.greatest(lo, ca)
        elif a.kind == "min":
            out[a.name] = F.least(lo, ca)
        else:
            out[a.name] = F.when(F.col(f"_f_{a.name}"), ca).otherwise(lo)
    helper = [c for c in joined.columns if c.startswith(("_l_", "_c_", "_f_"))] + ([] if keep_place else part)
    return joined.withColumns(out).drop(*helper)


def _carry(per_bucket: DataFrame, keys: list[str], aggs: list[Running], fanout: int, falling: bool = False) -> DataFrame:
    """Each bucket's aggregate over all earlier buckets of its key, in two levels.

    Buckets group into super-buckets of ``fanout``.  A window within each
    super-bucket gives the prefix over earlier buckets there; a window over
    the super-bucket totals gives the prefix over earlier super-buckets.  No
    task handles more than ``fanout`` buckets, or one key's super-buckets.
    """
    pb = per_bucket.withColumn(_SUPER, F.floor(F.col(_BUCKET) / F.lit(fanout)))
    along, latest = (F.desc, F.min_by) if falling else (F.asc, F.max_by)
    w1 = Window.partitionBy(*keys, _SUPER).orderBy(along(_BUCKET))
    before1 = w1.rowsBetween(Window.unboundedPreceding, -1)
    level1, level2_totals = {}, []
    for a in aggs:
        t = F.col(f"_t_{a.name}")
        if a.kind in ("count", "sum"):
            level1[f"_c1_{a.name}"] = F.sum(t).over(before1)
            level2_totals.append(F.sum(t).alias(f"_s_{a.name}"))
        elif a.kind in ("max", "min"):
            fn = F.max if a.kind == "max" else F.min
            level1[f"_c1_{a.name}"] = fn(t).over(before1)
            level2_totals.append(fn(t).alias(f"_s_{a.name}"))
        else:
            level1[f"_c1_{a.name}"] = F.lag(t).over(w1)
            level1[f"_f1_{a.name}"] = F.row_number().over(w1) == 1
            level2_totals.append(latest(t, F.col(_BUCKET)).alias(f"_s_{a.name}"))
    lvl1 = pb.select(*keys, _BUCKET, _SUPER, *[v.alias(k) for k, v in level1.items()])
    supers = pb.groupBy(*keys, _SUPER).agg(*level2_totals)
    w2 = Window.partitionBy(*keys).orderBy(along(_SUPER))
    before2 = w2.rowsBetween(Window.unboundedPreceding, -1)
    level2 = {}
    for a in aggs:
        t = F.col(f"_s_{a.name}")
        if a.kind in ("count", "sum"):
            level2[f"_c2_{a.name}"] = F.sum(t).over(before2)
        elif a.kind == "max":
            level2[f"_c2_{a.name}"] = F.max(t).over(before2)
        elif a.kind == "min":
            level2[f"_c2_{a.name}"] = F.min(t).over(before2)
        else:
            level2[f"_c2_{a.name}"] = F.lag(t).over(w2)
    lvl2 = supers.select(*keys, _SUPER, *[v.alias(k) for k, v in level2.items()])
    both = lvl1.join(lvl2, on=[*keys, _SUPER], how="left")
    out = {}
    for a in aggs:
        c1, c2 = F.col(f"_c1_{a.name}"), F.col(f"_c2_{a.name}")
        if a.kind in ("count", "sum"):
            out[f"_c_{a.name}"] = F.when(c1.isNull(), c2).when(c2.isNull(), c1).otherwise(c1 + c2)
        elif a.kind == "max":
            out[f"_c_{a.name}"] = F.greatest(c1, c2)
        elif a.kind == "min":
            out[f"_c_{a.name}"] = F.least(c1, c2)
        else:
            out[f"_c_{a.name}"] = F.when(F.col(f"_f1_{a.name}"), c2).otherwise(c1)
    return both.select(*keys, _BUCKET, *[v.alias(k) for k, v in out.items()])


def row_numbers(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column,
                name: str = "n") -> DataFrame:
    """1, 2, 3, ... per key in ``order``: the running count of rows."""
    return running(df, keys, order, bucket, [Running("count", F.lit(1), name)])
