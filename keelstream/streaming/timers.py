"""Pass rows through and fire a timer a fixed delay after each, on the recorded arrival clock.

Keyed by the whole line.  Timers are event-time timers on ``arrival`` (the
recorded processing time, so replays agree); registering the same line and
time twice keeps one timer.  A timer fires when the watermark passes it, so
timers after the last watermark of a run stay pending until later data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

OUTPUT = StructType([StructField("kind", StringType()), StructField("line", StringType()),
                     StructField("time", TimestampType())])


class DelayedTimer(StatefulProcessor):
    """Emits each row at once and a 'timer' row ``delay_ms`` after it."""

    def __init__(self, delay_ms: int = 5_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", StructType([StructField("times", ArrayType(LongType()))]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        micros = batch["arrival"].to_numpy().astype("datetime64[us]").astype("int64")
        times = set(self.pending.get()[0]) if self.pending.exists() else set()
        for t_us in set(micros.tolist()):
            fire_us = t_us + self.delay_ms * 1000
            if fire_us not in times:
                times.add(fire_us)
                self.handle.registerTimer(-(-fire_us // 1000))
        self.pending.update((sorted(times),))
        yield pd.DataFrame({"kind": "row", "line": key[0], "time": batch["arrival"].to_numpy()})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        when_ms = expiredTimerInfo.getExpiryTimeInMs()
        times = list(self.pending.get()[0]) if self.pending.exists() else []
        due = [t for t in times if -(-t // 1000) <= when_ms]
        rest = [t for t in times if -(-t // 1000) > when_ms]
        if rest:
            self.pending.update((rest,))
        else:
            self.pending.clear()
        if due:
            yield pd.DataFrame({"kind": ["timer"] * len(due), "line": [key[0]] * len(due),
                                "time": [pd.Timestamp(t, unit="us") for t in due]})

    def close(self) -> None:
        pass


def delayed_timer_stream(messages: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Rows and timers of a stream of (line, arrival) messages; timers run on a watermark 10 minutes behind ``arrival``."""
    keyed = messages.where(F.col("line").isNotNull()).select("line", "arrival").withWatermark("arrival", "10 minutes")
    return keyed.groupBy("line").transformWithStateInPandas(
        statefulProcessor=DelayedTimer(delay_seconds * 1000), outputStructType=OUTPUT, outputMode="Append",
        timeMode="EventTime")
