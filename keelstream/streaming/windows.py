"""Watermarked window counts on a stream.

``withWatermark`` lets Spark drop rows whose window has already closed and
emit each window once, when the watermark passes its end (append mode), or
on every change (update mode).  The watermark moves once per micro-batch, so
a stream agrees row for row with the batch replay
(``keelstream.operators.windows``) when each micro-batch holds one arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.operators.windows import windows_of


def window_counts_stream(readings: DataFrame, keys: list[str], size: int, slide: int | None = None,
                         delay: str = "2 seconds", ts_col: str = "ts") -> DataFrame:
    """Rows per key and event-time window of a streaming ``readings``; write in append mode."""
    timed = readings.withColumn("rt", F.timestamp_seconds(F.col(ts_col))).withWatermark("rt", delay)
    grouped = timed.groupBy(*keys, windows_of(F.col("rt"), size, slide).alias("w"))
    return grouped.agg(F.count(F.lit(1)).alias("count")).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
