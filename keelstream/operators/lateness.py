"""Allowed lateness and late side output for event-time windows.

With ``wm`` a row's watermark (see ``keelstream.operators.watermark``) and
``end`` the end of one of its windows, the row is, for that window:

- on time when ``wm`` is null or ``wm < end``;
- late but allowed when ``end <= wm < end + lateness``: the window emits
  again with its new total;
- expired otherwise, and not counted there.

A window's first emission is its on-time count; each allowed row then adds
one emission with the running total, in arrival order.  A row goes to the
side output only when every window holding it has expired it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.operators.windows import windows_of

ON_TIME, ALLOWED, EXPIRED = "on_time", "allowed", "expired"
# Emissions of one window that are made at a time.
EMISSIONS_PER_BLOCK = 10_000


def classify_windows(df: DataFrame, size: int, slide: int | None, lateness: int, ts_col: str = "ts",
                     wm_col: str = "wm") -> DataFrame:
    """One row per (row, window) with ``window_start``, ``window_end`` and ``status``."""
    w = df.withColumn("_w", windows_of(F.timestamp_seconds(F.col(ts_col)), size, slide))
    w = w.withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}).drop("_w")
    end, wm = F.unix_seconds(F.col("window_end")), F.col(wm_col)
    status = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
              .when(wm < end + F.lit(lateness), F.lit(ALLOWED))
              .otherwise(F.lit(EXPIRED)))
    return w.withColumn("status", status)


def window_totals(df: DataFrame, keys: list[str], size: int, slide: int | None = None, lateness: int = 2, ts_col: str = "ts",
                  wm_col: str = "wm", before: DataFrame | None = None) -> DataFrame:
    """Counts per window: keys, window_start, window_end, on_time, earlier, allowed, latest.

    ``before`` holds the totals of the rows before ``df``, so totals can be carried from one micro-batch to the next.
    ``allowed`` counts the late but allowed rows of ``df``, ``earlier`` those before it, and ``latest`` is the highest event time.
    """
    group = [*keys, "window_start", "window_end"]
    c = classify_windows(df, size, slide, lateness, ts_col, wm_col)
    status = F.col("status")
    now = (c.where(status != EXPIRED).groupBy(*group)
           .agg(F.count_if(status == ON_TIME).alias("on_time"), F.lit(0).cast("bigint").alias("earlier"),
                F.count_if(status == ALLOWED).alias("allowed"), F.max(ts_col).alias("latest")))
    if before is None:
        return now
    old = before.select(*group, "on_time", (F.col("earlier") + F.col("allowed")).alias("earlier"), F.lit(0).cast("bigint").alias("allowed"), "latest")
    return old.unionByName(now).groupBy(*group).agg(*[F.sum(n).alias(n) for n in ("on_time", "earlier", "allowed")], F.max("latest").alias("latest"))


def lateness_emissions(df: DataFrame, keys: list[str], order: list[str], bucket: Column, size: int,
                       slide: int | None = None, lateness: int = 2, ts_col: str = "ts",
                       wm_col: str = "wm", totals: DataFrame | None = None, fired: int | None = None) -> DataFrame:
    """Window counts with corrections: keys, window_start, window_end, emission, count.

    Each allowed row adds one to its window's total, whichever row it is, so two counts per window give all of its
    emissions: no row has to be put in order.  ``order`` and ``bucket`` are accepted for existing callers and change nothing.

    When ``df`` goes on from earlier rows, ``totals`` are the ``window_totals`` of both, and windows that end at
    ``fired`` or before have given their first count already.
    """
    if totals is None:
        totals = window_totals(df, keys, size, slide, lateness, ts_col, wm_col)
    has_first = F.when(F.col("on_time") > 0, 1).otherwise(0).cast("bigint")
    start = F.when(F.unix_seconds("window_end") > fired, 0) if fired is not None else F.lit(0)
    given = F.when(F.col("earlier") == 0, start)
    w = totals.withColumns({"_first": has_first, "_given": F.coalesce(given, F.col("earlier") + has_first).cast("bigint"),
                            "_last": F.col("earlier") + F.col("allowed") + has_first}).where("_last > _given")
    # In blocks, so that no array grows with a window's corrections.
    w = w.withColumn("_from", F.explode(F.sequence(F.col("_given") + 1, "_last", F.lit(EMISSIONS_PER_BLOCK).cast("bigint"))))
    w = w.withColumn("_n", F.explode(F.sequence("_from", F.least(F.col("_from") + EMISSIONS_PER_BLOCK - 1, "_last"))))
    return w.select(*keys, "window_start", "window_end", F.col("_n").cast("int").alias("emission"),
                    (F.col("on_time") + F.col("_n") - F.col("_first")).alias("count"))


def final_window_counts(df: DataFrame, keys: list[str], size: int, slide: int | None = None, lateness: int = 2,
                        ts_col: str = "ts", wm_col: str = "wm") -> DataFrame:
    """Each window's last emitted count: on-time plus allowed rows."""
    c = classify_windows(df, size, slide, lateness, ts_col, wm_col)
    return (c.where(F.col("status") != EXPIRED)
            .groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias("count")))


def expired_rows(df: DataFrame, size: int, slide: int | None = None, lateness: int = 2, ts_col: str = "ts",
                 wm_col: str = "wm") -> DataFrame:
    """Rows that every window holding them has expired: the late side output.

    A row's last window ends last, so the row is expired everywhere exactly
    when that window has expired it; no per-window rows are needed.
    """
    step = slide or size
    last_start = F.floor(F.col(ts_col) / step) * step
    end = last_start + F.lit(size)
    return df.where(F.col(wm_col).isNotNull() & (F.col(wm_col) >= end + F.lit(lateness)))


def lateness_report(df: DataFrame, keys: list[str], size: int, lateness: int = 2, delay: int = 2, ts_col: str = "ts",
                    wm_col: str = "wm") -> DataFrame:
    """Per key, how many rows are on time, allowed and expired for their ``size``-second window.

    ``delay_needed`` is the smallest watermark delay, in whole seconds, under
    which all of the key's rows would be on time; ``delay`` is the one that
    ``wm_col`` was made with.
    """
    c = classify_windows(df, size, None, lateness, ts_col, wm_col)
    needed = F.col(wm_col) + F.lit(delay + 1) - F.unix_seconds(F.col("window_end"))
    return c.groupBy(*keys).agg(*[F.count_if(F.col("status") == s).alias(s) for s in (ON_TIME, ALLOWED, EXPIRED)],
                                F.greatest(F.max(needed), F.lit(0)).cast("bigint").alias("delay_needed"))
