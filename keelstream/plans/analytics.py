"""Per-sensor results over the landed readings table, so that raw lines are parsed only once."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelstream.operators.scan import PLACE, Running, bucket_seconds, busy_key_bucket, running, seconds_bucket
from keelstream.operators.windows import accepted_windows
from keelstream.plans.landing import readings_landing_job
from keelstream.session import work_path, written
from keelstream.sinks.store import AppendTable


def per_second(readings: DataFrame) -> DataFrame:
    """Readings per sensor and second: ``n`` and the largest temp. All results below follow from these rows."""
    return readings.groupBy("id", "ts").agg(F.count(F.lit(1)).alias("n"), F.max("temp").alias("top"))


def with_sensor_history(readings: DataFrame, seconds: DataFrame, size: int = 5, gap: int = 5) -> DataFrame:
    """Each reading with its sensor's totals up to its ts, in its window of ``size`` s and in its session.

    ``seconds`` are the readings ``per_second``. A session goes on while neighbouring ts differ by at most ``gap`` seconds.
    The seconds are shuffled once, by sensor and, for busy sensors, by blocks of time; all results are found where they then are.
    """
    # Blocks of whole windows, so that none is cut.
    width = size * math.ceil(bucket_seconds(seconds, "ts", seconds=True) / size)
    block = busy_key_bucket(seconds_bucket("ts", width), "id", seconds)
    # By window and then ts is the order of ts, and the windows' sums need no other.
    order, ts = ["_window", "ts"], F.col("ts")
    best = F.struct(F.col("top").alias("temp"), (-ts).alias("back"))
    s = running(seconds.withColumn("_window", F.floor(ts / size) * size), ["id"], order, block, [
        Running("sum", "n", "cnt"), Running("max", best, "_best"), Running("max", "ts", "_previous", before=True)], keep_place=True)
    in_window = Window.partitionBy(*PLACE, "_window")
    s = s.withColumns({"window_cnt": F.sum("n").over(in_window), "window_max": F.max("top").over(in_window)})
    # A session's first second, with the number of readings before it.
    starts = F.when(F.col("_previous").isNull() | (ts - F.col("_previous") > gap), F.struct("ts", (F.col("cnt") - F.col("n")).alias("earlier")))
    s = running(s.withColumn("_starts", starts), ["id"], order, block, [Running("max", "_starts", "_session")], keep_place=True)
    # It ends where the next one starts, or with the sensor's last reading.
    s = running(s, ["id"], [-ts], block, [Running("min", "_starts.earlier", "_until", before=True), Running("max", "cnt", "_all")], falling=True)
    s = s.select("id", "ts", "cnt", F.col("_best.temp").alias("max_temp"), (-F.col("_best.back")).alias("max_ts"),
                 F.timestamp_seconds("_window").alias("window_start"), "window_cnt", "window_max",
                 F.timestamp_seconds("_session.ts").alias("session_start"),
                 (F.coalesce("_until", "_all") - F.col("_session.earlier")).alias("session_cnt"))
    return readings.join(s, ["id", "ts"])


def readings_analytics_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Land all readings, then return each with its sensor's rolling, window and session results.

    Counts and maxima per 5 s window starting every 2 s go to a table of their own below ``path``.
    """
    root = path or work_path(spark, "tables", "analytics", unique=True)
    readings = readings_landing_job(spark, base_dir, root, batch_id)
    seconds = written(per_second(readings), "seconds")
    sliding = (accepted_windows(seconds, 5, 2, wm_col=None)
               .groupBy("id", "window_start").agg(F.sum("n").alias("count"), F.max("top").alias("max_temp"))
               .select("id", "window_start", (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"), "count", "max_temp"))
    AppendTable(spark, f"{root}/sliding_windows").append(sliding, batch_id)
    return with_sensor_history(readings, seconds).select(
        "source", "src_ref", "id", "ts", "temp", "cnt", "max_temp", "max_ts", "window_start", "window_cnt", "window_max",
        "session_start", "session_cnt")
