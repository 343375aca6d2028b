"""Following a topic in micro-batches that carry their own state from one to the next.

Each micro-batch's new messages are written below ``root`` and handed to a
function that computes with ordinary DataFrame operators.  What later batches
need is a small table per batch, read from the batch before, so a batch that
is repeated after a failure computes and writes the same rows again.  The
stream's checkpoint holds the files read, and a table of positions the offsets
read per slot, so a message that is delivered again is dropped however late it
comes.  Files must land in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from keelstream.operators.scan import bucket_seconds, time_bucket
from keelstream.sinks.store import AppendTable
from keelstream.streaming import runner
from keelstream.streaming.positions import joined_up, not_yet_read, offsets_read


def follow_topic(spark: SparkSession, inbox: str, schema: str, identity: list[str], root: str,
                 handle: Callable[[DataFrame, int], None], max_files: int | None = None) -> None:
    """Call ``handle(messages, batch_id)`` for everything that landed in ``inbox`` since the last run.

    ``identity`` names a message's position: its slot's columns, then its offset.
    ``max_files`` bounds a micro-batch; a backlog then takes several of them.
    """
    *slot, offset = identity
    landed, positions = AppendTable(spark, f"{root}/messages"), AppendTable(spark, f"{root}/positions")

    def write(batch: DataFrame, batch_id: int) -> None:
        types = dict(batch.dtypes)
        read = positions.read_previous(batch_id, ", ".join([*[f"`{c}` {types[c]}" for c in slot], "first bigint, last bigint"]))
        landed.append(not_yet_read(batch.dropDuplicates(identity), read, slot, offset), batch_id)
        messages = landed.read_batch(batch_id, schema)
        handle(messages, batch_id)
        positions.append(joined_up(read.unionByName(offsets_read(messages, slot, offset)), slot).coalesce(1), batch_id)

    stream = runner.read_landed(spark, inbox, schema, max_files)
    runner.run_available(stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write))


def batch_bucket(batch: DataFrame) -> Column:
    """Scan buckets of arrival for one micro-batch."""
    return time_bucket("arrival", bucket_seconds(batch, "arrival"))
