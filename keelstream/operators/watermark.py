"""Event-time watermarks replayed over a recorded arrival order.

A row's watermark is the largest event time among rows that arrived strictly
before it, across all keys, minus a fixed delay; the first row has none.  On
a stream this is what ``withWatermark`` tracks.  In batch it is a prefix
maximum over the whole arrival order, computed with the bucketed scan so that
no single task sorts every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.operators.scan import Running, running

ARRIVAL_ORDER = ["arrival", "slot", "msg_offset"]


def with_watermark_column(df: DataFrame, bucket: Column, time_col: str = "ts", delay: int = 2,
                          order: list[str] | None = None, out: str = "wm", tasks: int | None = None) -> DataFrame:
    """Add ``out`` = max(``time_col`` of strictly earlier arrivals) - ``delay`` (same unit).

    ``shared_buckets`` gives the ``bucket`` and ``tasks`` that keep each task small.
    """
    scanned = running(df, [], order or ARRIVAL_ORDER, bucket, [Running("max", time_col, "_seen", before=True)], tasks=tasks)
    return scanned.withColumn(out, F.col("_seen") - F.lit(delay)).drop("_seen")


def event_time(col: str = "ts") -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(F.col(col))
