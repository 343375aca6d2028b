"""Event-time sessions and running totals that a stream gives out once they are final.

A result is final when the watermark has passed it: the largest event time of
any key's readings, less a delay.  So the last results of a sensor that goes
silent come out too.  What isn't final is saved: open sessions as one row each,
readings ahead of the watermark as they are, and each sensor's totals up to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators.rolling import running_count_max
from keelstream.operators.scan import WHOLE_KEY, bucket_seconds, busy_key_bucket, busy_keys, seconds_bucket, shared_buckets
from keelstream.operators.watermark import with_watermark_column
from keelstream.operators.windows import watermarked_sessions
from keelstream.sinks.store import AppendTable
from keelstream.streaming.follow import follow_topic
from keelstream.streaming.sensors import FEED, IDENTITY, READING, typed_readings

SESSION = "id string, session_start timestamp, session_end timestamp, count bigint, closed boolean"
TOTAL = READING + ", cnt bigint, max_temp double, closed boolean"
RESULT = ("kind string, id string, session_start timestamp, session_end timestamp, slot int, msg_offset bigint, ts bigint, "
          "count bigint, max_temp double")

#: What a step of ``follow_event_time`` gets: readings with the watermark each saw, the watermark after them, batch id.
Step = Callable[[DataFrame, int, int], None]


def follow_event_time(spark: SparkSession, inbox: str, root: str, steps: list[Step], delay: int = 2, max_files: int | None = None) -> None:
    """Call each step with every micro-batch's readings; the watermark goes on where the last batch left it.

    Readings are written with their watermark, so the steps read them instead of working it out again.
    """
    clock, marked = AppendTable(spark, f"{root}/clock"), AppendTable(spark, f"{root}/marked")

    def handle(messages: DataFrame, batch_id: int) -> None:
        readings = typed_readings(messages, root, batch_id)
        seen = clock.read_previous(batch_id, "ts bigint").agg(F.max("ts")).first()[0]
        latest = max((t for t in (seen, readings.agg(F.max("ts")).first()[0]) if t is not None), default=None)
        clock.append(spark.createDataFrame([(latest,)], "ts bigint").coalesce(1), batch_id)
        if latest is None:
            return
        bucket, tasks = shared_buckets(readings)
        timed = with_watermark_column(readings, bucket, "ts", delay, tasks=tasks)
        if seen is not None:
            timed = timed.withColumn("wm", F.greatest("wm", F.lit(seen - delay)))
        marked.append(timed, batch_id)
        timed = marked.read_batch(batch_id, READING + ", wm bigint")
        for step in steps:
            step(timed, latest - delay, batch_id)

    follow_topic(spark, inbox, FEED, IDENTITY, root, handle, max_files)


def _busy_bucket(timed: DataFrame, seconds: str, busy: list | None) -> Column:
    """Scan buckets of the column ``seconds`` for the batch's ``busy`` sensors; any other sensor is one bucket."""
    busy = busy_keys("id", timed) if busy is None else busy
    if not busy:
        return F.lit(WHOLE_KEY)
    return busy_key_bucket(seconds_bucket(seconds, bucket_seconds(timed, "ts", seconds=True)), "id", timed, busy=busy)


def sessions_step(spark: SparkSession, root: str, gap: int) -> Step:
    """Merge the batch's readings into the open sessions; those that the watermark has reached are closed."""
    sessions = AppendTable(spark, f"{root}/sessions")

    def step(timed: DataFrame, watermark: int, batch_id: int, busy: list | None = None) -> None:
        before = sessions.read_previous(batch_id, SESSION).where("not closed").drop("closed")
        found = watermarked_sessions(timed, ["id"], gap, _busy_bucket(timed, "_back", busy), before=before)
        sessions.append(found.withColumn("closed", F.unix_seconds("session_end") <= watermark), batch_id)

    return step


def totals_step(spark: SparkSession, root: str) -> Step:
    """Count each sensor's readings and their maximum in event-time order; those up to the watermark are closed."""
    rows, totals = AppendTable(spark, f"{root}/rows"), AppendTable(spark, f"{root}/totals")

    def step(timed: DataFrame, watermark: int, batch_id: int, busy: list | None = None) -> None:
        held = rows.read_previous(batch_id, TOTAL).where("not closed").drop("cnt", "max_temp", "closed")
        done = totals.read_previous(batch_id, "id string, done bigint, top double")
        kept = held.unionByName(timed.where("wm is null or ts > wm").drop("wm"))
        counted = running_count_max(kept, ["id"], ["ts"], _busy_bucket(timed, "ts", busy), "temp", peers=True).join(done, "id", "left")
        rows.append(counted.select(*held.columns, (F.col("cnt") + F.coalesce("done", F.lit(0))).alias("cnt"),
                                   F.greatest("max_temp", "top").alias("max_temp"), (F.col("ts") <= watermark).alias("closed")), batch_id)
        new = rows.read_batch(batch_id, TOTAL).where("closed").select("id", "cnt", "max_temp")
        totals.append(done.union(new).groupBy("id").agg(F.max("done").alias("done"), F.max("top").alias("top")), batch_id)

    return step


def run_event_time_results(spark: SparkSession, inbox: str, root: str, max_files: int | None = None, gap: int = 5, delay: int = 2) -> DataFrame:
    """Each sensor's sessions and running totals, each given out once, when the watermark has passed it."""
    steps = [sessions_step(spark, root, gap), totals_step(spark, root)]

    def both(timed: DataFrame, watermark: int, batch_id: int) -> None:
        busy = busy_keys("id", timed)
        for step in steps:
            step(timed, watermark, batch_id, busy)

    follow_event_time(spark, inbox, root, [both], delay, max_files)
    sessions = AppendTable(spark, f"{root}/sessions").read(SESSION).where("closed").withColumn("kind", F.lit("session"))
    totals = AppendTable(spark, f"{root}/rows").read(TOTAL).where("closed").withColumn("kind", F.lit("total")).withColumnRenamed("cnt", "count")
    return sessions.unionByName(totals, allowMissingColumns=True).select(*[c.split()[0] for c in RESULT.split(", ")])


def run_sessions(spark: SparkSession, inbox: str, root: str, max_files: int | None = None, gap: int = 5, delay: int = 2,
                 ended: bool = False) -> DataFrame:
    """Each sensor's closed sessions; with ``ended``, also those still open, as the topic won't go on."""
    follow_event_time(spark, inbox, root, [sessions_step(spark, root, gap)], delay, max_files)
    table = AppendTable(spark, f"{root}/sessions")
    closed = table.read(SESSION).where("closed")
    last = table.batches()[-1:] if ended else []
    return closed.unionByName(table.read_batch(last[0], SESSION).where("not closed")).drop("closed") if last else closed.drop("closed")
