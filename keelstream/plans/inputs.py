"""Shared inputs of the jobs: deduplicated messages, parsed readings, tokens and bucket widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators.scan import bucket_seconds, busy_key_bucket, seconds_bucket, shared_buckets, time_bucket
from keelstream.operators.watermark import with_watermark_column
from keelstream.sources.readings import parse_json_readings, parse_readings, read_reading_files, readings_from_feed
from keelstream.sources.tables import file_lines, read_table, word_messages
from keelstream.sources.words import tokens

# Arrival order of topic messages, and of tokens within a message.
ARRIVAL_ORDER = ["arrival", "slot", "msg_offset"]
TOKEN_ORDER = ["arrival", "slot", "msg_offset", "pos"]


def feed_readings(spark: SparkSession, base_dir: str, keep_line: bool = False) -> DataFrame:
    """Valid readings of the sensor line topic: slot, msg_offset, arrival, id, ts, temp (and line)."""
    return readings_from_feed(read_table(spark, base_dir, "sensor_feed"), keep_line=keep_line)


def timed_readings(spark: SparkSession, base_dir: str, delay: int = 2) -> DataFrame:
    """The readings of the sensor line topic with the watermark that each saw, as ``wm``."""
    bucket, tasks = shared_buckets(read_table(spark, base_dir, "sensor_feed"))
    return with_watermark_column(feed_readings(spark, base_dir), bucket, "ts", delay, ARRIVAL_ORDER, tasks=tasks)


def json_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings of the JSON sensor topic, parsed where read and then each message once."""
    raw = read_table(spark, base_dir, "sensor_json").select("slot", "msg_offset", "arrival", "payload")
    return parse_json_readings(raw, on_error="quarantine").readings.distinct()


def file_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines of the landed reading files: file, line_no, id, ts, temp."""
    return read_reading_files(file_lines(spark, base_dir), on_error="quarantine").readings


def word_topic_tokens(spark: SparkSession, base_dir: str, topic: str = "words") -> DataFrame:
    """Tokens of one word topic: topic, slot, msg_offset, arrival, pos, word."""
    sep = "," if topic == "words_csv" else " "
    return tokens(word_messages(spark, base_dir, topic=topic), sep=sep).withColumn("pos", F.col("pos").cast("int"))


def bucket_width(spark: SparkSession, base_dir: str, table: str, col: str = "arrival") -> float:
    """Bucket width in seconds for a raw table, from the spread of its arrival times."""
    return bucket_seconds(read_table(spark, base_dir, table), col)


def micros_bucket(spark: SparkSession, base_dir: str, table: str, col: str, width: float | None = None) -> Column:
    """Buckets of a column holding epoch microseconds, sized from the table's arrival times, or ``width`` seconds wide."""
    width_us = max(1, int(round(max(1.0, width or bucket_width(spark, base_dir, table)) * 1_000_000)))
    return F.floor(F.col(col) / F.lit(width_us))


def arrival_bucket(spark: SparkSession, base_dir: str, table: str, col: str = "arrival", width: float | None = None) -> Column:
    """Buckets of ``col`` sized from the raw table's arrival times, or ``width`` seconds wide."""
    return time_bucket(col, width or bucket_width(spark, base_dir, table, col))


def ts_bucket(spark: SparkSession, base_dir: str, table: str = "sensor_feed", col: str = "ts") -> Column:
    """Buckets of event-time seconds, sized like ``arrival_bucket`` from the table's arrival times."""
    return seconds_bucket(col, max(1.0, bucket_width(spark, base_dir, table)))


def sensor_bucket(spark: SparkSession, base_dir: str, bucket: Column) -> Column:
    """``bucket`` for the busy sensors of the line topic, one bucket for each other sensor."""
    lines = read_table(spark, base_dir, "sensor_feed").select("slot", "msg_offset", "line")
    return busy_key_bucket(bucket, "id", lines, lambda part: parse_readings(part, on_error="quarantine").readings)
