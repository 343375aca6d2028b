"""Landing and monitoring jobs that keep tables current across runs.

Landing takes a ``batch_id``; its tables are idempotent per batch id, so a
rerun of the same batch changes nothing.  The other jobs follow the topic as a
stream (``keelstream.streaming``) and go on from their saved positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.session import work_path
from keelstream.sinks.store import AppendTable
from keelstream.sources.readings import parse_json_readings, parse_readings, read_reading_files
from keelstream.sources.tables import file_lines, read_table, topic_files
from keelstream.streaming import jobs

READINGS_SCHEMA = "source string, src_ref string, id string, ts bigint, temp double"
QUARANTINE_SCHEMA = "source string, src_ref string, raw string, error string"


def tagged_rows(parsed: DataFrame, source: str, identity: list[str], raw: str) -> DataFrame:
    """Rows parsed with ``on_error="tag"`` as ``kind`` 'readings' (id, ts, temp) or 'quarantine' (raw text and error)."""
    good = F.col("error").isNull()
    return parsed.select(
        F.when(good, F.lit("readings")).otherwise(F.lit("quarantine")).alias("kind"), F.lit(source).alias("source"),
        F.concat_ws(":", *[F.col(c).cast("string") for c in identity]).alias("src_ref"),
        *[F.when(good, F.col(c)).alias(c) for c in ("id", "ts", "temp")], F.when(~good, F.col(raw)).alias("raw"), "error")


def landing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every input row of the three sources once, as ``kind`` 'readings' or 'quarantine'.

    Each source is read and parsed once.  Messages are deduplicated as typed rows, and only bad ones still carry
    their raw text.  File lines are each their own row.
    """
    feed = parse_readings(read_table(spark, base_dir, "sensor_feed").select("slot", "msg_offset", "line"), on_error="tag").readings
    js = parse_json_readings(read_table(spark, base_dir, "sensor_json").select("slot", "msg_offset", "payload"), on_error="tag").readings
    lines = read_reading_files(file_lines(spark, base_dir), on_error="tag").readings
    return (tagged_rows(feed, "feed", ["slot", "msg_offset"], "line").distinct()
            .unionByName(tagged_rows(js, "json", ["slot", "msg_offset"], "payload").distinct())
            .unionByName(tagged_rows(lines, "file", ["file", "line_no"], "line")))


def quarantine_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad input of every reading source, with source, reference, raw text and reason."""
    return landing_rows(spark, base_dir).where(F.col("kind") == "quarantine").select("source", "src_ref", "raw", "error")


def readings_landing_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """All valid readings of the three sources landed in one table; bad input in a quarantine table.

    A later batch into the same ``path`` lands only rows that no earlier one did. Each batch folder is split by
    ``kind`` into the two tables.
    """
    root = path or work_path(spark, "tables", "landing", unique=True)
    table = AppendTable(spark, f"{root}/landed")
    fresh = table.without_earlier(landing_rows(spark, base_dir), batch_id, ["source", "src_ref"])
    table.append(fresh, batch_id, split_by="kind")
    return table.read_part("kind=readings", READINGS_SCHEMA).select("source", "src_ref", "id", "ts", "temp")


def topic_lines_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Each message of the sensor topic once, its value the line exactly as sent.

    The topic is read as a stream from its earliest message.  Messages and the positions read go to tables below
    ``path``; another run with it reads on from there.
    """
    root = path or work_path(spark, "tables", "topic", unique=True)
    return jobs.run_topic_lines(spark, topic_files(base_dir, "sensor_feed"), root)


def sensor_monitor_job(spark: SparkSession, base_dir: str, path: str | None = None, seconds: float = 10.0) -> DataFrame:
    """Reading counts per sensor kept in a count table; no-drop alerts appended to an alert log.

    The topic is read as a stream. Another run with the same ``path`` reads on where this one stopped, and both
    tables are then those of a single run. Returns the count table.
    """
    root = path or work_path(spark, "tables", "monitor", unique=True)
    return jobs.run_sensor_monitor(spark, topic_files(base_dir, "sensor_feed"), root, seconds)
