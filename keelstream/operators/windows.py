"""Time windows, sessions and count windows.

Time windows are half-open ``[start, start + size)``, aligned to the epoch,
and only windows holding a row appear.  Grouped window aggregates combine
map-side, so a hot key costs no more than others.  Sessions and count windows
depend on each key's row order and use the bucketed scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.operators.scan import Running, running


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def windows_of(time_col: Column, size: int, slide: int | None = None) -> Column:
    """The window struct (``start``, ``end``) of each window holding the row."""
    if slide is None or slide == size:
        return F.window(time_col, _seconds(size))
    return F.window(time_col, _seconds(size), _seconds(slide))


def accepted_windows(df: DataFrame, size: int, slide: int | None = None, ts_col: str = "ts",
                     wm_col: str | None = "wm") -> DataFrame:
    """One row per (row, window) the row lies in, kept when ``wm`` is null or before the window's end.

    ``ts_col`` holds epoch seconds and ``wm_col`` a watermark in the same unit;
    rows whose watermark has passed a window's end are too late for it.
    """
    w = df.withColumn("_w", windows_of(F.timestamp_seconds(F.col(ts_col)), size, slide))
    w = w.withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}).drop("_w")
    if wm_col is not None:
        w = w.where(F.col(wm_col).isNull() | (F.col(wm_col) < F.unix_seconds(F.col("window_end"))))
    return w


def event_window_counts(df: DataFrame, keys: list[str], size: int, slide: int | None = None,
                        ts_col: str = "ts", wm_col: str | None = "wm") -> DataFrame:
    """Rows per key and event-time window, counting only rows the watermark accepts."""
    return (accepted_windows(df, size, slide, ts_col, wm_col)
            .groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias("count")))


def event_window_max_last(df: DataFrame, keys: list[str], order: list[str], size: int, slide: int | None = None,
                          ts_col: str = "ts", wm_col: str | None = "wm", value: str = "temp") -> DataFrame:
    """Per key and window: ``max_<value>`` and the ``ts`` of the row latest in ``order``."""
    last = F.max_by(F.col(ts_col), F.struct(*[F.col(c) for c in order]))
    return (accepted_windows(df, size, slide, ts_col, wm_col)
            .groupBy(*keys, "window_start", "window_end")
            .agg(F.max(value).alias(f"max_{value}"), last.alias(ts_col)))


def arrival_window_counts(df: DataFrame, keys: list[str], size: int, slide: int | None = None,
                          time_col: str = "arrival") -> DataFrame:
    """Rows per key and processing-time window of ``time_col``; nothing is late."""
    return (df.withColumn("_w", windows_of(F.col(time_col), size, slide))
            .groupBy(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))
            .agg(F.count(F.lit(1)).alias("count")))


def sessions(df: DataFrame, keys: list[str], time_us: Column, gap_seconds: float, bucket: Column,
             tiebreak: list[str] | None = None, before: DataFrame | None = None) -> DataFrame:
    """Sessions per key: rows at most ``gap_seconds`` after the previous one join it.

    ``time_us`` is the row time in epoch microseconds.  Returns keys,
    ``session_start`` and ``session_end`` (last row plus the gap, as UTC
    timestamps) and ``count``.  Two scans find each row's predecessor and then
    its session's first row; neither sorts a whole key in one task.
    ``before`` holds sessions of earlier rows that later ones may still join, as returned here.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    order = [F.col("_t"), *[F.col(c) for c in (tiebreak or [])]]
    d = df.select(*keys, *(tiebreak or []), time_us.alias("_t")).withColumns({"_from": F.col("_t"), "_rows": F.lit(1).cast("long")})
    if before is not None:
        # An open session counts as its last row, with the rest of it in tow.
        held = before.select(*keys, (F.unix_micros("session_end") - gap_us).alias("_t"), F.unix_micros("session_start").alias("_from"),
                             F.col("count").alias("_rows"))
        d = d.unionByName(held, allowMissingColumns=True)
    d = running(d, keys, order, bucket, [Running("max", "_t", "_prev", before=True)], keep_place=True)
    starts = F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_us), F.col("_t"))
    d = running(d.withColumn("_start", starts), keys, order, bucket, [Running("max", "_start", "_session")])
    return (d.groupBy(*keys, "_session")
            .agg(F.sum("_rows").alias("count"), F.max("_t").alias("_last"), F.min("_from").alias("_first"))
            .select(*keys,
                    F.timestamp_micros(F.col("_first")).alias("session_start"),
                    F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
                    "count"))


def watermarked_sessions(df: DataFrame, keys: list[str], gap: int, width: float | Column, ts_col: str = "ts",
                         wm_col: str = "wm", before: DataFrame | None = None) -> DataFrame:
    """Sessions per key as a stream closes them: keys, ``session_start``, ``session_end`` and ``count``.

    A row whose time plus ``gap`` isn't past the watermark it saw is dropped.
    Any other joins a neighbour at most ``gap`` seconds away, unless that
    neighbour's session had closed by then.  So a row at ``ts`` that saw ``wm``
    reaches back over the seconds from ``max(ts - gap, wm - gap + 1)`` on, and a
    session ends at each second that no later one reaches back to.  Two scans
    over the seconds, latest first, find these ends; neither sorts a whole key
    in one task.  ``width`` is the scan's bucket width in seconds, or the bucket
    itself, of the negated seconds in ``_back``.

    ``before`` holds sessions of earlier rows that are still open, as returned
    here.  Each counts as its first and its last second, the last one reaching
    back to the first.
    """
    ts, wm = F.col(ts_col), F.col(wm_col)
    reach = F.greatest(ts - F.lit(gap), wm - F.lit(gap - 1))
    d = (df.where(wm.isNull() | (ts + F.lit(gap) > wm))
         .select(*keys, (-ts).alias("_back"), F.lit(1).cast("long").alias("_rows"), reach.alias("_reach")))
    if before is not None:
        first, last = F.unix_seconds("session_start"), F.unix_seconds("session_end") - gap
        ends = [F.struct((-at).alias("_back"), n.cast("long").alias("_rows"), to.alias("_reach"))
                for at, n, to in ((first, F.lit(0), first - gap), (last, F.col("count"), first))]
        d = d.unionByName(before.select(*keys, F.inline(F.array(*ends))))
    d = d.groupBy(*keys, "_back").agg(F.sum("_rows").alias("_rows"), F.min("_reach").alias("_reach"))
    bucket = width if isinstance(width, Column) else F.floor(F.col("_back") / F.lit(max(1, int(width))))
    d = running(d, keys, ["_back"], bucket, [Running("min", "_reach", "_reached", before=True)], keep_place=True)
    ends = F.when(F.col("_reached").isNull() | (F.col("_reached") > -F.col("_back")), -F.col("_back"))
    d = running(d.withColumn("_end", ends), keys, ["_back"], bucket, [Running("min", "_end", "_last")])
    return (d.groupBy(*keys, "_last").agg(F.max("_back").alias("_first"), F.sum("_rows").alias("count"))
            .select(*keys, F.timestamp_seconds(-F.col("_first")).alias("session_start"),
                    F.timestamp_seconds(F.col("_last") + F.lit(gap)).alias("session_end"), "count"))


def count_windows(numbered: DataFrame, keys: list[str], size: int, slide: int | None = None,
                  n_col: str = "n", aggs: list[Column] | None = None, full_only: bool | None = None) -> DataFrame:
    """Aggregates over a key's rows by position ``n`` (1, 2, 3, ...).

    Tumbling (``slide`` None): rows ``1..size`` form window 1, the next
    ``size`` window 2, and so on; only full windows are returned.  Sliding:
    a window closes at every ``slide``-th row ``k`` and covers rows
    ``k - size + 1 .. k``; short leading windows are returned.  Each row is
    sent to the few windows holding it and an ordinary grouped aggregate
    does the rest, so no window needs its rows in one place.
    """
    n = F.col(n_col)
    if slide is not None and aggs is None:
        # How many rows a window holds follows from where it closes.
        return numbered.where(n % slide == 0).select(*keys, n.alias("k"), F.least(n, F.lit(size)).cast("long").alias("count"))
    aggs = aggs or [F.count(F.lit(1)).alias("count")]
    if slide is None:
        out = numbered.withColumn("window_no", F.floor((n - 1) / size) + 1)
        grouped = out.groupBy(*keys, "window_no").agg(*aggs, F.count(F.lit(1)).alias("_rows"))
        if full_only is None or full_only:
            grouped = grouped.where(F.col("_rows") == size)
        return grouped.drop("_rows")
    # Windows that hold row n close at the multiples of slide in [n, n + size - 1].
    first_k = F.ceil(n / slide) * slide
    ks = F.sequence(first_k, n + size - 1, F.lit(slide).cast("bigint"))
    out = numbered.withColumn("k", F.explode(F.when(first_k <= n + size - 1, ks).otherwise(F.array().cast("array<bigint>"))))
    grouped = out.groupBy(*keys, "k").agg(*aggs, F.max(n).alias("_last"))
    return grouped.where(F.col("_last") == F.col("k")).drop("_last")
