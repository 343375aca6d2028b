"""Jobs over the sensor line topic (``sensor_feed``).

Readings are the valid lines, each message once, in arrival order
``(arrival, slot, msg_offset)``.  Order-dependent jobs use the bucketed scan
with buckets of arrival (or of event time for event-time order) sized from
the table, so the busiest sensor never sorts in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators import aggregates, alerts, lateness, rolling, routing, windows
from keelstream.operators.scan import Running, busy_key_bucket, busy_keys
from keelstream.operators.watermark import with_watermark_column
from keelstream.plans.inputs import (ARRIVAL_ORDER, arrival_bucket, bucket_width, feed_readings, micros_bucket,
                                     sensor_bucket, timed_readings, ts_bucket)
from keelstream.session import work_path
from keelstream.sinks.store import AppendTable, valid_rows
from keelstream.sources.readings import parse_readings
from keelstream.sources.tables import read_table, sensor_messages, topic_files
from keelstream.streaming.event_time import run_sessions

IDENTITY = ["slot", "msg_offset"]


def _bucket(spark: SparkSession, base_dir: str, width: float | None = None):
    return arrival_bucket(spark, base_dir, "sensor_feed", width=width)


def _sensor_bucket(spark: SparkSession, base_dir: str):
    return sensor_bucket(spark, base_dir, _bucket(spark, base_dir))


def landed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings of the topic, parsed and written once; bad lines stay in a quarantine table."""
    lines = read_table(spark, base_dir, "sensor_feed").select(*IDENTITY, "arrival", "line")
    return valid_rows(parse_readings(lines, on_error="tag").readings, "line", "sensor_feed", once=True)


def parse_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings of the topic: slot, msg_offset, arrival, id, ts, temp; bad lines go to a quarantine table."""
    return landed_readings(spark, base_dir).select(*IDENTITY, "arrival", "id", "ts", "temp")


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic's bad lines with their identity and reason."""
    return parse_readings(sensor_messages(spark, base_dir), on_error="quarantine").quarantine


def processing_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with ``pt`` = the recorded arrival, so replays give the same times."""
    return feed_readings(spark, base_dir).select(*IDENTITY, "id", "ts", "temp", F.col("arrival").alias("pt"))


def filter_threshold_job(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Readings hotter than ``threshold``."""
    return routing.above(feed_readings(spark, base_dir), threshold).select(*IDENTITY, "id", "ts", "temp")


def reading_router_job(spark: SparkSession, base_dir: str, threshold: float = 30.0, path: str | None = None,
                       batch_id: int = 0) -> DataFrame:
    """Readings routed to a high and a low output by temp; bad lines set aside.

    One pass writes both outputs (filed by ``route``) and the set-aside lines;
    the two outputs are returned together, each row with its route.
    """
    root = path or work_path(spark, "tables", "router", unique=True)
    labelled = routing.label_high_low(feed_readings(spark, base_dir), threshold, out="route")
    outputs = AppendTable(spark, f"{root}/routed")
    outputs.append(labelled.select(*IDENTITY, "id", "ts", "temp", "route"), batch_id, split_by="route")
    AppendTable(spark, f"{root}/set_aside").append(quarantined_lines(spark, base_dir), batch_id)
    high = outputs.read_part("route=high", ROUTED_SCHEMA)
    low = outputs.read_part("route=low", ROUTED_SCHEMA)
    return (high.withColumn("route", F.lit("high")).unionByName(low.withColumn("route", F.lit("low")))
            .select(*IDENTITY, "id", "ts", "temp", "route"))


ROUTED_SCHEMA = "slot int, msg_offset bigint, id string, ts bigint, temp double"


def select_where_job(spark: SparkSession, base_dir: str, sensor: str = "sensor_1", use_sql: bool = False) -> DataFrame:
    """(slot, msg_offset, id, temp) of one sensor, through the DataFrame API or SQL."""
    r = feed_readings(spark, base_dir)
    if not use_sql:
        return r.select(*IDENTITY, "id", "temp").where(F.col("id") == sensor)
    r.createOrReplaceTempView("readings")
    return spark.sql("SELECT slot, msg_offset, id, temp FROM readings WHERE id = :sensor", args={"sensor": sensor})


def side_output_job(spark: SparkSession, base_dir: str, threshold: float = 30.0, path: str | None = None,
                    batch_id: int = 0) -> DataFrame:
    """Branch 'main' keeps hot readings' raw lines; branch 'side' keeps (id, temp) of the others.

    The two outputs are written separately in one pass and returned together.
    """
    root = path or work_path(spark, "tables", "side_output", unique=True)
    split = routing.side_output_split(feed_readings(spark, base_dir, keep_line=True), threshold)
    table = AppendTable(spark, f"{root}/outputs")
    table.append(split, batch_id, split_by="branch")
    schema = "slot int, msg_offset bigint, line string, id string, temp double"
    main = table.read_part("branch=main", schema).withColumn("branch", F.lit("main"))
    side = table.read_part("branch=side", schema).withColumn("branch", F.lit("side"))
    return main.unionByName(side).select(*IDENTITY, "branch", "line", "id", "temp")


def quarantine_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad input set aside by the landing job, counted per source and reason."""
    from keelstream.plans.landing import quarantine_of

    return quarantine_of(spark, base_dir).groupBy("source", "error").agg(F.count(F.lit(1)).alias("count"))


def connect_co_map_job(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Hot readings as (id, temp) and the others whole, merged into one output."""
    r = feed_readings(spark, base_dir)
    return routing.connect_map(routing.above(r, threshold), r.where(F.col("temp") <= threshold))


def lateral_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading paired with the '_'-separated parts of its id and their lengths."""
    parts = routing.lateral_parts(feed_readings(spark, base_dir).select(*IDENTITY, "id"))
    return parts.select(*IDENTITY, "id", "pos", "word", "len")


def rolling_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum temp per sensor, ts of the sensor's first reading."""
    r = feed_readings(spark, base_dir)
    out = rolling.rolling_max(r, ["id"], ARRIVAL_ORDER, _sensor_bucket(spark, base_dir), "temp", ("ts",))
    return out.select(*IDENTITY, "id", "ts", "temp")


def rolling_max_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the earliest reading so far holding the sensor's maximum temp."""
    r = feed_readings(spark, base_dir)
    out = rolling.rolling_max_by(r, ["id"], ARRIVAL_ORDER, _sensor_bucket(spark, base_dir), "temp", ("ts", "temp"))
    return out.select(*IDENTITY, "id", "ts", "temp")


def rolling_reduce_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum temp per sensor with the current reading's ts."""
    r = feed_readings(spark, base_dir)
    out = rolling.rolling_reduce(r, ["id"], ARRIVAL_ORDER, _sensor_bucket(spark, base_dir), "temp")
    return out.select(*IDENTITY, "id", "ts", "temp")


def over_arrival_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative count and maximum temp per sensor in arrival order."""
    r = feed_readings(spark, base_dir)
    out = rolling.running_count_max(r, ["id"], ARRIVAL_ORDER, _sensor_bucket(spark, base_dir), "temp")
    return out.select(*IDENTITY, "id", "cnt", "max_temp")


def over_event_time_job(spark: SparkSession, base_dir: str, delay: int = 2) -> DataFrame:
    """Cumulative count and maximum per sensor in event-time order; rows behind the watermark dropped."""
    kept = timed_readings(spark, base_dir, delay).where(F.col("wm").isNull() | (F.col("ts") > F.col("wm")))
    out = rolling.running_count_max(kept, ["id"], ["ts"], sensor_bucket(spark, base_dir, ts_bucket(spark, base_dir)), "temp", peers=True)
    return out.select(*IDENTITY, "id", "ts", "cnt", "max_temp")


def group_min_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum temp per sensor."""
    return aggregates.min_max_per_key(feed_readings(spark, base_dir), ["id"], "temp")


def group_multi_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum temp per sensor and second."""
    return aggregates.max_per_key(feed_readings(spark, base_dir), ["id", "ts"], "temp", "max_temp")


def top_n_per_key_job(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` highest temps per sensor with rank."""
    return aggregates.top_n_per_key(feed_readings(spark, base_dir), ["id"], "temp", n, tiebreak=ARRIVAL_ORDER)


def jump_alert_job(spark: SparkSession, base_dir: str, limit: float = 10.0) -> DataFrame:
    """Readings more than ``limit`` away from the sensor's previous reading."""
    r = feed_readings(spark, base_dir)
    out = rolling.jump_alerts(r, ["id"], ARRIVAL_ORDER, _sensor_bucket(spark, base_dir), limit)
    return out.select(*IDENTITY, "id", "prev_temp", "temp")


def no_drop_alert_job(spark: SparkSession, base_dir: str, seconds: float = 10.0) -> DataFrame:
    """Alerts when a sensor rose and did not fall within ``seconds`` of arrival time."""
    r = feed_readings(spark, base_dir)
    return alerts.no_drop_alerts(r, ["id"], ARRIVAL_ORDER, _sensor_bucket(spark, base_dir), "arrival", seconds)


def retract_changelog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum temp per sensor as retractions and additions."""
    r = feed_readings(spark, base_dir)
    out = rolling.max_changelog(r, ["id"], ARRIVAL_ORDER, _sensor_bucket(spark, base_dir), "temp", "max_temp")
    return out.select(*IDENTITY, "id", "is_add", "max_temp")


def watermark_bounded_job(spark: SparkSession, base_dir: str, delay: int = 2) -> DataFrame:
    """Event time ``rt`` and the watermark ``wm`` each reading saw, as UTC timestamps."""
    return timed_readings(spark, base_dir, delay).select(
        *IDENTITY, "id", F.timestamp_seconds("ts").alias("rt"), F.timestamp_seconds("wm").alias("wm"))


def _window_counts(spark, base_dir, delay, size, slide=None) -> DataFrame:
    return windows.event_window_counts(timed_readings(spark, base_dir, delay), ["id"], size, slide)


def watermark_ascending_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s counts per sensor under a watermark with no delay: out-of-order readings drop."""
    return _window_counts(spark, base_dir, 0, 5)


def tumble_event_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor per 5 s event-time window, 2 s watermark."""
    return _window_counts(spark, base_dir, 2, 5)


def slide_event_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor per 5 s window every 2 s, 2 s watermark."""
    return _window_counts(spark, base_dir, 2, 5, 2)


def slide_reduce_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 5 s / 2 s window: maximum temp and the ts of the last-arrived reading."""
    out = windows.event_window_max_last(timed_readings(spark, base_dir, 2), ["id"], ARRIVAL_ORDER, 5, 2)
    return out.select("id", "window_start", "window_end", "max_temp", "ts")


def session_event_job(spark: SparkSession, base_dir: str, gap: int = 5) -> DataFrame:
    """Readings per sensor per event-time session closed by a ``gap``-second silence."""
    r = feed_readings(spark, base_dir)
    bucket = sensor_bucket(spark, base_dir, micros_bucket(spark, base_dir, "sensor_feed", "_t"))
    return windows.sessions(r, ["id"], F.col("ts") * F.lit(1_000_000), gap, bucket, tiebreak=IDENTITY)


def lateness_tumble_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s counts per sensor, 2 s delay, 2 s lateness: a first result, then corrections."""
    return lateness.lateness_emissions(timed_readings(spark, base_dir, 2), ["id"], ARRIVAL_ORDER, F.lit(0), 5, None, 2)


def lateness_slide_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 s counts every 5 s per sensor, 2 s delay, 2 s lateness, with corrections."""
    return lateness.lateness_emissions(timed_readings(spark, base_dir, 2), ["id"], ARRIVAL_ORDER, F.lit(0), 30, 5, 2)


def late_side_output_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings no 5 s window accepted under a 2 s delay and 2 s lateness."""
    return lateness.expired_rows(timed_readings(spark, base_dir, 2), 5, None, 2).select(*IDENTITY, "id", "ts", "temp")


def lateness_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings on time, allowed and expired for their 5 s window, and the delay that would keep all."""
    return lateness.lateness_report(timed_readings(spark, base_dir, 2), ["id"], 5, 2, 2)


def session_event_watermarked_job(spark: SparkSession, base_dir: str, gap: int = 5, path: str | None = None) -> DataFrame:
    """Event-time sessions per sensor, followed as a stream with a 2 s watermark, with those still open at its end.

    Each session is written once, when the watermark reaches its end. Another run with the same ``path`` goes on.
    """
    root = path or work_path(spark, "tables", "sessions", unique=True)
    return run_sessions(spark, topic_files(base_dir, "sensor_feed"), root, gap=gap, ended=True)


def stats_changelog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, minimum and maximum temp per sensor as retractions and additions."""
    stats = [Running("count", F.lit(1), "cnt"), Running("min", "temp", "min_temp"), Running("max", "temp", "max_temp")]
    out = rolling.changelog(feed_readings(spark, base_dir), ["id"], ARRIVAL_ORDER, _sensor_bucket(spark, base_dir), stats)
    return out.select(*IDENTITY, "id", "is_add", "cnt", "min_temp", "max_temp")


#: Readings per sensor and 5 s window that the watermark accepts, with the sensor's totals up to that window.
#: The totals run over one row per window, however many readings a sensor sends.
WINDOW_TOTALS = """
WITH counted AS (
  SELECT id, w.start AS window_start, w.end AS window_end, count(*) AS count, max(temp) AS top
  FROM (SELECT id, temp, wm, window(rt, '5 seconds') AS w FROM timed_readings)
  WHERE wm IS NULL OR wm < w.end
  GROUP BY id, w)
SELECT id, window_start, window_end, count,
       sum(count) OVER so_far AS total, max(top) OVER so_far AS max_temp
FROM counted
WINDOW so_far AS (PARTITION BY id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def window_totals_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """In SQL: each sensor's count per 5 s event-time window, with its running total and maximum."""
    timed = timed_readings(spark, base_dir, 2).select("id", "temp", F.timestamp_seconds("ts").alias("rt"), F.timestamp_seconds("wm").alias("wm"))
    timed.createOrReplaceTempView("timed_readings")
    return spark.sql(WINDOW_TOTALS)


def sensor_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sensor: readings, temps, hot readings, last temp and arrival, jumps, no-drop alerts, sessions, expired readings.

    Lines are parsed once, and bad ones set aside. The counts of the four other results come together in one pass.
    """
    r, width = landed_readings(spark, base_dir), bucket_width(spark, base_dir, "sensor_feed")
    clock, busy = _bucket(spark, base_dir, width), busy_keys("id", r)
    bucket = busy_key_bucket(clock, "id", r, busy=busy)
    by_second = busy_key_bucket(micros_bucket(spark, base_dir, "sensor_feed", "_t", width), "id", r, busy=busy)
    found = {
        "jumps": rolling.jump_alerts(r, ["id"], ARRIVAL_ORDER, bucket),
        "no_drops": alerts.no_drop_alerts(r, ["id"], ARRIVAL_ORDER, bucket, "arrival", 10.0),
        "sessions": windows.sessions(r, ["id"], F.col("ts") * F.lit(1_000_000), 5, by_second),
        "expired": lateness.expired_rows(with_watermark_column(r, clock, "ts", 2, ARRIVAL_ORDER), 5, None, 2),
    }
    events = routing.union_all(*[df.select("id", F.lit(name).alias("event")) for name, df in found.items()])
    counts = events.groupBy("id").agg(*[F.count_if(F.col("event") == name).alias(name) for name in found])
    last = F.max_by(F.struct("temp", "arrival"), F.struct(*ARRIVAL_ORDER)).alias("last")
    report = r.groupBy("id").agg(F.count("*").alias("readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                                 F.avg("temp").alias("avg_temp"), F.count_if(F.col("temp") > 30).alias("high"), last)
    return report.join(counts, "id", "left").select(
        "id", "readings", "min_temp", "max_temp", "avg_temp", "high", F.col("last.temp").alias("last_temp"), F.col("last.arrival").alias("last_seen"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in found])
