"""Running word counts on a stream, continued across micro-batches and restarts.

A micro-batch's tokens are numbered per word by the bucketed scan and each
word's stored total is added, so a frequent word is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators.scan import row_numbers
from keelstream.sinks.store import AppendTable
from keelstream.sources.words import tokens
from keelstream.streaming.follow import batch_bucket, follow_topic

MESSAGE = "topic string, slot int, msg_offset bigint, arrival timestamp, line string"
TOKEN_ORDER = ["arrival", "slot", "msg_offset", "pos"]
COUNTED = "slot int, msg_offset bigint, pos int, word string, count bigint"


def run_running_counts(spark: SparkSession, inbox: str, root: str, max_files: int | None = None) -> DataFrame:
    """Each token of the space-separated topic with its word's count so far; returns all that was emitted."""
    totals, out = AppendTable(spark, f"{root}/totals"), AppendTable(spark, f"{root}/counts")

    def handle(messages: DataFrame, batch_id: int) -> None:
        before = totals.read_previous(batch_id, "word string, total bigint")
        found = tokens(messages.where("topic = 'words'"), sep=" ").select("word", *TOKEN_ORDER)
        numbered = row_numbers(found, ["word"], TOKEN_ORDER, batch_bucket(messages), "n").join(before, "word", "left")
        out.append(numbered.select("slot", "msg_offset", F.col("pos").cast("int").alias("pos"), "word",
                                   (F.col("n") + F.coalesce("total", F.lit(0))).alias("count")), batch_id)
        counted = out.read_batch(batch_id, COUNTED).select("word", F.col("count").alias("total"))
        totals.append(before.unionByName(counted).groupBy("word").agg(F.max("total").alias("total")), batch_id)

    follow_topic(spark, inbox, MESSAGE, ["topic", "slot", "msg_offset"], root, handle, max_files)
    return out.read(COUNTED)
