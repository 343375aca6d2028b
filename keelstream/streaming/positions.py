"""What has been read of a topic: per slot, the offsets read, as intervals.

A stretch of offsets without a gap is one row, however many messages it
holds, so the table grows with gaps.  Messages that a slot delivers late fill
its gaps; messages delivered again lie within an interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets of a slot that one task puts in order.
BLOCK = 1_000_000


def joined_up(intervals: DataFrame, slot: list[str]) -> DataFrame:
    """``intervals`` (slot, first, last) with those that touch or overlap as one."""
    by_slot = Window.partitionBy(*slot).orderBy("first", "last")
    reached = F.max("last").over(by_slot.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("first") > reached + 1), F.col("first"))
    grouped = intervals.withColumn("_starts", starts).withColumn("_start", F.max("_starts").over(by_slot))
    return grouped.groupBy(*slot, "_start").agg(F.max("last").alias("last")).select(*slot, F.col("_start").alias("first"), "last")


def offsets_read(messages: DataFrame, slot: list[str], offset: str = "msg_offset") -> DataFrame:
    """The offsets of ``messages`` as intervals; first within blocks of offsets, so that no task orders a whole slot."""
    seen = messages.select(*slot, F.col(offset).alias("first"), F.floor(F.col(offset) / BLOCK).alias("_block")).distinct()
    place = F.row_number().over(Window.partitionBy(*slot, "_block").orderBy("first"))
    runs = seen.withColumn("_run", F.col("first") - place).groupBy(*slot, "_block", "_run")
    return joined_up(runs.agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("_block", "_run"), slot)


def not_yet_read(messages: DataFrame, read: DataFrame, slot: list[str], offset: str = "msg_offset") -> DataFrame:
    """The messages whose offset lies in no interval of ``read``.

    A slot's intervals are one row here.  A message beyond the last of them, as most are, is compared with its end alone.
    """
    by_slot = read.groupBy(*slot).agg(F.max("last").alias("_end"), F.collect_list(F.struct("first", "last")).alias("_read"))
    at = F.col(offset)
    new = F.col("_end").isNull() | (at > F.col("_end")) | ~F.exists("_read", lambda i: at.between(i["first"], i["last"]))
    return messages.join(by_slot, slot, "left").where(new).select(*messages.columns)


def starting_offsets(read: DataFrame, topic: str, slot: str = "slot") -> str:
    """Where a Kafka reader goes on, as its ``startingOffsets``: the first offset of each slot that hasn't been read.

    One row per slot reaches the driver, as the reader needs them there.  Slots that have no row start at their first message.
    """
    import json

    ends = read.groupBy(slot).agg(F.min(F.struct("first", "last")).alias("lowest")).collect()
    return json.dumps({topic: {str(r[slot]): r.lowest["last"] + 1 for r in ends}})
