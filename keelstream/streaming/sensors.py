"""Sensor jobs that follow the line topic, stop, and go on from their saved state.

Each ``run_*`` function handles what has landed in ``inbox`` since its last run
with the same ``root``, and returns everything emitted so far.  Order-dependent
results use the bucketed scan within a micro-batch and start from a small table
of the batch before, so a busy sensor never has all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators import lateness as late
from keelstream.operators.alerts import no_drop_alerts
from keelstream.operators.rolling import top_n_changelog
from keelstream.operators.routing import label_high_low
from keelstream.operators.scan import Running, row_numbers, running
from keelstream.operators.watermark import ARRIVAL_ORDER, with_watermark_column
from keelstream.operators.windows import count_windows
from keelstream.sinks import jdbc
from keelstream.sinks.store import AppendTable, KeyedTable, latest_per_key
from keelstream.sources.readings import parse_readings
from keelstream.streaming.follow import batch_bucket, follow_topic

FEED = "slot int, msg_offset bigint, arrival timestamp, msg_key string, line string"
READING = "slot int, msg_offset bigint, arrival timestamp, id string, ts bigint, temp double"
IDENTITY = ["slot", "msg_offset"]


def typed_readings(messages: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The micro-batch's readings. Lines are parsed once and written once, the bad ones apart with their reason."""
    table = AppendTable(messages.sparkSession, f"{root}/parsed")
    tagged = parse_readings(messages, on_error="tag").readings.withColumn("valid", F.col("error").isNull())
    table.append(tagged.select(*IDENTITY, "arrival", "id", "ts", "temp", F.when(~F.col("valid"), F.col("line")).alias("line"), "error", "valid"),
                 batch_id, split_by="valid")
    return table.read_batch(batch_id, READING + ", valid boolean").where("valid").drop("valid")


def _carried(before: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """One row per key after a batch: the changed ones, and the others as they were."""
    return before.join(changed.select(key), key, "left_anti").unionByName(changed)


SENSOR = "id string, old_first bigint, old_max double, old_max_ts bigint, old_temp double"
LIVE = (READING + ", first_ts bigint, max_temp double, max_ts bigint, prev_temp double, jump boolean, route string")


def with_history(readings: DataFrame, sensors: DataFrame, limit: float) -> DataFrame:
    """Each reading with its sensor's first ts, maximum so far, previous temp and whether it jumped by over ``limit``.

    ``sensors`` holds the same values as of the batch before.
    """
    first = F.struct(*ARRIVAL_ORDER, "ts")
    best = F.struct("temp", (-F.unix_micros("arrival")).alias("a"), (-F.col("slot")).alias("s"), (-F.col("msg_offset")).alias("o"), "ts")
    r = running(readings, ["id"], ARRIVAL_ORDER, batch_bucket(readings), [
        Running("min", first, "_first"), Running("max", best, "_best"), Running("prev", "temp", "_prev")])
    r = r.join(sensors, "id", "left").withColumn("prev_temp", F.coalesce("_prev", "old_temp"))
    stands = F.coalesce(F.col("old_max") >= F.col("_best.temp"), F.lit(False))
    return r.select(*readings.columns, F.coalesce("old_first", "_first.ts").alias("first_ts"),
                    F.when(stands, F.col("old_max")).otherwise(F.col("_best.temp")).alias("max_temp"),
                    F.when(stands, F.col("old_max_ts")).otherwise(F.col("_best.ts")).alias("max_ts"), "prev_temp",
                    F.coalesce(F.abs(F.col("temp") - F.col("prev_temp")) > limit, F.lit(False)).alias("jump"))


def run_live_readings(spark: SparkSession, inbox: str, root: str, max_files: int | None = None, threshold: float = 30.0,
                      limit: float = 10.0, database: tuple[str, str, dict] | None = None) -> DataFrame:
    """Route readings by temperature, with running maxima and jumps.

    High and low readings are filed apart, jumps go to an alert log, and each sensor's latest temperature to a
    table keyed by id, which is also merged into ``database`` (JDBC address, table name, properties) if given.
    """
    sensors, routed = AppendTable(spark, f"{root}/sensors"), AppendTable(spark, f"{root}/routed")
    jumps, latest = AppendTable(spark, f"{root}/jumps"), KeyedTable(spark, f"{root}/latest", ["id"])

    def handle(messages: DataFrame, batch_id: int) -> None:
        before = sensors.read_previous(batch_id, SENSOR)
        rows = with_history(typed_readings(messages, root, batch_id), before, limit)
        routed.append(label_high_low(rows, threshold, out="route"), batch_id, split_by="route")
        rows = routed.read_batch(batch_id, LIVE)
        jumps.append(rows.where("jump").select(*IDENTITY, "id", "prev_temp", "temp"), batch_id)
        last = latest_per_key(rows, ["id"], ARRIVAL_ORDER, ["first_ts", "max_temp", "max_ts", "temp"])
        sensors.append(_carried(before, last.toDF(*before.columns), "id"), batch_id)
        latest.upsert(last.select("id", "temp"), batch_id)
        if database:
            url, table, properties = database
            jdbc.upsert(last.select("id", "temp"), url, table, ["id"], properties)

    follow_topic(spark, inbox, FEED, IDENTITY, root, handle, max_files)
    return routed.read(LIVE).select(*IDENTITY, "id", "ts", "temp", "route", "first_ts", "max_temp", "max_ts", "prev_temp", "jump")


CHANGE = "slot int, msg_offset bigint, arrival timestamp, id string, rank int, is_add boolean, temp double"
TOP = "id string, rank int, temp double"


def run_top_temps(spark: SparkSession, inbox: str, root: str, max_files: int | None = None, n: int = 2) -> DataFrame:
    """Each sensor's ``n`` highest temperatures as retractions and additions.

    The changes are applied to a table keyed by sensor and rank, which is also what the next micro-batch starts from.
    """
    changes, top = AppendTable(spark, f"{root}/changes"), KeyedTable(spark, f"{root}/top", ["id", "rank"])

    def handle(messages: DataFrame, batch_id: int) -> None:
        readings = typed_readings(messages, root, batch_id)
        found = top_n_changelog(readings, ["id"], ARRIVAL_ORDER, batch_bucket(readings), "temp", n, top.read(TOP, before=batch_id))
        changes.append(found.select(*IDENTITY, "arrival", "id", "rank", "is_add", "temp"), batch_id)
        added = changes.read_batch(batch_id, CHANGE).where("is_add")
        top.upsert(latest_per_key(added, ["id", "rank"], ARRIVAL_ORDER, ["temp"]), batch_id)

    follow_topic(spark, inbox, FEED, IDENTITY, root, handle, max_files)
    return changes.read(CHANGE).drop("arrival")


TAIL = "id string, n bigint, recent array<struct<n: bigint, temp: double>>"
SUMMARY = "kind string, id string, n bigint, count bigint, min_temp double, max_temp double, avg_temp double"


def run_reading_count_windows(spark: SparkSession, inbox: str, root: str, max_files: int | None = None, size: int = 5,
                              slide: int = 2) -> DataFrame:
    """Summaries of each sensor's last ``size`` readings: at every ``size``-th one ('tumble') and every ``slide``-th ('slide').

    A sensor's last ``size - 1`` readings are what the next micro-batch needs.
    """
    tails, numbered, out = (AppendTable(spark, f"{root}/{name}") for name in ("tails", "numbered", "summaries"))

    def handle(messages: DataFrame, batch_id: int) -> None:
        before, readings = tails.read_previous(batch_id, TAIL), typed_readings(messages, root, batch_id)
        r = row_numbers(readings, ["id"], ARRIVAL_ORDER, batch_bucket(readings), "k").join(before.select("id", "n"), "id", "left")
        new = r.select("id", (F.col("k") + F.coalesce("n", F.lit(0))).alias("n"), "temp", F.lit(True).alias("new"))
        old = before.select("id", F.inline("recent")).withColumn("new", F.lit(False))
        numbered.append(new.unionByName(old), batch_id)
        rows = numbered.read_batch(batch_id, "id string, n bigint, temp double, new boolean")
        summary = [F.count(F.lit(1)).alias("count"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                   F.round(F.avg("temp"), 4).alias("avg_temp"), F.max_by("new", "n").alias("closes")]
        closed = [count_windows(rows, ["id"], size, step, aggs=summary).where("closes").withColumn("kind", F.lit(kind))
                  for kind, step in (("tumble", size), ("slide", slide))]
        out.append(closed[0].unionByName(closed[1]).withColumnRenamed("k", "n").drop("closes"), batch_id)
        last = rows.groupBy("id").agg(F.max("n").alias("last"))
        recent = rows.join(last, "id").where(F.col("n") > F.col("last") - (size - 1))
        tails.append(recent.groupBy("id").agg(F.max("n").alias("n"), F.collect_list(F.struct("n", "temp")).alias("recent")), batch_id)

    follow_topic(spark, inbox, FEED, IDENTITY, root, handle, max_files)
    return out.read(SUMMARY)


CLOCKED = "id string, last double, deadline timestamp, clock timestamp"


def log_no_drops(readings: DataFrame, root: str, batch_id: int, seconds: float) -> None:
    """Add a micro-batch's no-drop alerts to the log; save the deadlines that the clock hasn't reached, and the clock."""
    sensors, due, log = (AppendTable(readings.sparkSession, f"{root}/{name}") for name in ("sensors", "deadlines", "alerts"))
    before = sensors.read_previous(batch_id, CLOCKED)
    due.append(no_drop_alerts(readings, ["id"], ARRIVAL_ORDER, batch_bucket(readings), "arrival", seconds, state=before), batch_id)
    deadlines = due.read_batch(batch_id, "id string, fire_time timestamp")
    clock = readings.select("arrival").union(before.select("clock")).agg(F.max("arrival").alias("clock"))
    timed = deadlines.join(F.broadcast(clock))
    log.append(timed.where("fire_time <= clock").select("id", "fire_time"), batch_id)
    pending = timed.where("fire_time > clock").select("id", F.col("fire_time").alias("deadline"))
    last = latest_per_key(readings, ["id"], ARRIVAL_ORDER, ["temp"]).toDF("id", "last")
    known = _carried(before.select("id", "last"), last, "id").join(pending, "id", "left")
    sensors.append(known.join(F.broadcast(clock)).select("id", "last", "deadline", "clock"), batch_id)


def run_no_drop_alerts(spark: SparkSession, inbox: str, root: str, max_files: int | None = None, seconds: float = 10.0) -> DataFrame:
    """No-drop alerts whose deadline the clock has reached, the clock being the latest arrival of any sensor.

    Later deadlines are saved, to fire or be cancelled when the topic goes on.
    """
    follow_topic(spark, inbox, FEED, IDENTITY, root,
                 lambda messages, batch_id: log_no_drops(typed_readings(messages, root, batch_id), root, batch_id, seconds), max_files)
    return AppendTable(spark, f"{root}/alerts").read("id string, fire_time timestamp")


EMITTED = ("kind string, id string, window_start timestamp, window_end timestamp, emission int, count bigint, slot int, "
           "msg_offset bigint, ts bigint, temp double")


WINDOW_TOTALS = "id string, window_start timestamp, window_end timestamp, on_time bigint, earlier bigint, allowed bigint, latest bigint"


def run_lateness_windows(spark: SparkSession, inbox: str, root: str, max_files: int | None = None, size: int = 5,
                         delay: int = 2, lateness: int = 2) -> DataFrame:
    """Event-time window counts, their corrections and late readings, each emitted once.

    Late readings are filed apart from the counts. A window fires when a reading of any sensor moves the watermark to its end.
    Of a window that can still change, only the counts are saved; one whose lateness has passed is forgotten.
    """
    windows, marked, out = (AppendTable(spark, f"{root}/{name}") for name in ("windows", "marked", "emitted"))
    end = F.unix_seconds("window_end")

    def handle(messages: DataFrame, batch_id: int) -> None:
        before, readings = windows.read_previous(batch_id, WINDOW_TOTALS), typed_readings(messages, root, batch_id)
        seen, latest = before.agg(F.max("latest")).first()[0], readings.agg(F.max("ts")).first()[0]
        if latest is None:
            windows.append(before, batch_id)
            return
        bucket, fired = batch_bucket(readings), None
        timed = with_watermark_column(readings, bucket, "ts", delay)
        if seen is not None:
            fired = seen - delay
            timed = timed.withColumn("wm", F.greatest("wm", F.lit(fired)))
            before = before.where(end + lateness > fired)
        marked.append(timed, batch_id)
        timed = marked.read_batch(batch_id, READING + ", wm bigint")
        windows.append(late.window_totals(timed, ["id"], size, None, lateness, before=before), batch_id)
        totals = windows.read_batch(batch_id, WINDOW_TOTALS)
        counts = late.lateness_emissions(timed, ["id"], ARRIVAL_ORDER, bucket, size, None, lateness, totals=totals, fired=fired)
        watermark = max(latest, latest if seen is None else seen) - delay
        expired = late.expired_rows(timed, size, None, lateness).drop("wm", "arrival")
        out.append(counts.where(end <= watermark).withColumn("kind", F.lit("window")).unionByName(
            expired.withColumn("kind", F.lit("late")), allowMissingColumns=True), batch_id, split_by="kind")

    follow_topic(spark, inbox, FEED, IDENTITY, root, handle, max_files)
    return out.read(EMITTED).select(*[c.split()[0] for c in EMITTED.split(", ")])
