"""Per-key processing with state, timers and side outputs, on Spark's own state stores and timers.

User logic is a ``StatefulProcessor``: Spark keeps its state per key across
micro-batches and restarts, and calls it with a key's new rows and when its
timers are due.  ``run_keyed_process`` runs one over a landed topic and files
its outputs apart.  ``NoDropAlert`` is such a processor: an alert unless a
rise is followed by a fall in time, and a side output for cancelled alerts.

A key's rows of one micro-batch are processed by one task, in arrival order;
``max_files`` bounds a micro-batch.  ``NoDropAlert`` holds only the numbers of
these rows, and gives its outputs out as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from keelstream.sinks.store import AppendTable
from keelstream.sources.readings import parse_readings
from keelstream.streaming import runner

FEED = "slot int, msg_offset bigint, arrival timestamp, msg_key string, line string"
OUTPUT = "output string, id string, time timestamp, temp double"
#: Readings whose outputs are given out together.
AT_ONCE = 10_000


class NoDropAlert(StatefulProcessor):
    """Output 'alert' when a rise isn't followed by a fall within ``wait`` seconds, 'cancel' for a fall that comes in time."""

    def __init__(self, wait: float = 10.0):
        self.wait = pd.Timedelta(seconds=wait)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("last", StructType().add("temp", "double").add("due", "timestamp"))

    @staticmethod
    def _timer(due: pd.Timestamp) -> int:
        return -(-due.value // 1_000_000)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([part[["arrival", "slot", "msg_offset", "temp"]] for part in rows], ignore_index=True)
        order = np.lexsort([new["msg_offset"], new["slot"], new["arrival"]])
        last, due = self.state.get() if self.state.exists() else (None, None)
        due = armed = None if due is None else pd.Timestamp(due)
        for first in range(0, len(order), AT_ONCE):
            part, out = new.iloc[order[first : first + AT_ONCE]], []
            for now, temp in zip(part["arrival"], part["temp"], strict=True):
                if due is not None and due <= now:
                    out.append(("alert", key[0], due, None))
                    due = None
                if last is None or temp > last:
                    due = due or now + self.wait
                elif temp < last and due is not None:
                    out.append(("cancel", key[0], now, temp))
                    due = None
                last = temp
            yield pd.DataFrame(out, columns=["output", "id", "time", "temp"])
        if armed is not None and armed != due:
            self.handle.deleteTimer(self._timer(armed))
        if due is not None and armed != due:
            self.handle.registerTimer(self._timer(due))
        self.state.update((last, due))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, due = self.state.get()
        self.state.update((last, None))
        yield pd.DataFrame([("alert", key[0], pd.Timestamp(due), None)], columns=["output", "id", "time", "temp"])

    def close(self) -> None:
        pass


def run_keyed_process(spark: SparkSession, inbox: str, root: str, processor: StatefulProcessor, max_files: int | None = None,
                      clock: str = "EventTime") -> DataFrame:
    """Run ``processor`` per sensor over the readings that landed since the last run; returns all outputs so far.

    Its timers run on the recorded arrival (``clock`` 'EventTime') or on the machine's time ('ProcessingTime').
    """
    runner.use_rocksdb_state(spark)
    messages = runner.read_landed(spark, inbox, FEED, max_files).withWatermark("arrival", "1 second")
    readings = parse_readings(messages.dropDuplicatesWithinWatermark(["slot", "msg_offset"]), on_error="quarantine").readings
    outputs = readings.select("slot", "msg_offset", "arrival", "id", "temp").groupBy("id").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=StructType.fromDDL(OUTPUT), outputMode="Append", timeMode=clock)
    table = AppendTable(spark, f"{root}/outputs")
    runner.run_available(outputs.writeStream.outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
                         .foreachBatch(lambda batch, batch_id: table.append(batch, batch_id, split_by="output")))
    return table.read(OUTPUT).select(*[F.col(c.split()[0]) for c in OUTPUT.split(", ")])
