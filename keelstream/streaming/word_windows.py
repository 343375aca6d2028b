"""Words per window and per burst of processing time, given out once their time is over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators.scan import bucket_seconds
from keelstream.operators.windows import arrival_window_counts, sessions
from keelstream.sinks.store import AppendTable
from keelstream.sources.words import tokens
from keelstream.streaming.follow import follow_topic
from keelstream.streaming.word_counts import MESSAGE

WINDOW = "kind string, word string, window_start timestamp, window_end timestamp, count bigint, closed boolean"


def run_word_windows(spark: SparkSession, inbox: str, root: str, max_files: int | None = None, size: int = 5, slide: int = 2,
                     gap: int = 5) -> DataFrame:
    """Each word's count per window ('tumble', 'slide') and per burst ('session') of the space-separated topic.

    The clock is the latest arrival of any message. A window is over when the clock reaches its end, a burst when the
    clock is past it, since a word that arrives at its very end would still join. What is open is saved as counts.
    """
    clock, windows = AppendTable(spark, f"{root}/clock"), AppendTable(spark, f"{root}/windows")

    def handle(messages: DataFrame, batch_id: int) -> None:
        messages = messages.where("topic = 'words'")
        clock.append(clock.read_previous(batch_id, "now timestamp").union(messages.select("arrival")).agg(F.max("now").alias("now")), batch_id)
        found = tokens(messages, sep=" ")
        before = windows.read_previous(batch_id, WINDOW).where("not closed").drop("closed")
        counted = [arrival_window_counts(found, ["word"], size, step).withColumn("kind", F.lit(kind)) for kind, step in (("tumble", None), ("slide", slide))]
        held = before.where("kind <> 'session'")
        timed = (held.unionByName(counted[0]).unionByName(counted[1])
                 .groupBy("kind", "word", "window_start", "window_end").agg(F.sum("count").alias("count")))
        bucket = F.floor(F.col("_t") / max(1, int(bucket_seconds(messages, "arrival") * 1_000_000)))
        bursts = before.where("kind = 'session'").select("word", F.col("window_start").alias("session_start"), F.col("window_end").alias("session_end"), "count")
        bursts = sessions(found, ["word"], F.unix_micros("arrival"), gap, bucket, ["slot", "msg_offset", "pos"], before=bursts)
        both = timed.unionByName(bursts.select(F.lit("session").alias("kind"), "word", F.col("session_start").alias("window_start"),
                                               F.col("session_end").alias("window_end"), "count"))
        now = F.broadcast(clock.read_batch(batch_id, "now timestamp"))
        over = (F.col("window_end") < F.col("now")) | ((F.col("window_end") == F.col("now")) & (F.col("kind") != "session"))
        windows.append(both.join(now).withColumn("closed", over).drop("now"), batch_id)

    follow_topic(spark, inbox, MESSAGE, ["topic", "slot", "msg_offset"], root, handle, max_files)
    return windows.read(WINDOW).where("closed").drop("closed")
