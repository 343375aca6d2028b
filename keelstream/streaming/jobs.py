"""Restartable jobs over landed topic and file folders.

Each run processes what has landed (``availableNow``) and stops; running
again with the same ``root`` resumes from the positions and tables below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators.aggregates import count_per_key
from keelstream.sinks.store import AppendTable, KeyedTable
from keelstream.sources.files import with_event_time
from keelstream.sources.readings import read_reading_files
from keelstream.sources.words import tokens
from keelstream.streaming import landing, runner
from keelstream.streaming.follow import follow_topic
from keelstream.streaming.sensors import FEED, IDENTITY, log_no_drops, typed_readings
from keelstream.streaming.word_counts import MESSAGE

READING_FILES_SCHEMA = "file string, line_no int, line string"


def run_sensor_monitor(spark: SparkSession, inbox: str, root: str, seconds: float = 10.0, max_files: int | None = None) -> DataFrame:
    """Bring each sensor's reading count and the log of no-drop alerts up to date; returns the counts.

    The log has the alerts whose deadline the clock has reached. Those that are still pending are saved, so that a
    fall after a stop cancels them as it would have without the stop.
    """
    counts = KeyedTable(spark, f"{root}/counts", ["id"])

    def handle(messages: DataFrame, batch_id: int) -> None:
        readings = typed_readings(messages, root, batch_id)
        counts.upsert(count_per_key(readings, ["id"]), batch_id, add=("count",))
        log_no_drops(readings, root, batch_id, seconds)

    follow_topic(spark, inbox, FEED, IDENTITY, root, handle, max_files)
    return counts.read("id string, count bigint")


def run_landing(spark: SparkSession, feed_inbox: str, json_inbox: str, files_inbox: str, root: str) -> DataFrame:
    """Land everything that arrived in the three inboxes; return the readings table."""
    for source, inbox in zip(landing.SOURCES, (feed_inbox, json_inbox, files_inbox), strict=True):
        landing.land_source(spark, source, inbox, root)
    return landing.read_landed(spark, root, "readings").select("source", "src_ref", "id", "ts", "temp")


def run_topic_lines(spark: SparkSession, inbox: str, root: str) -> DataFrame:
    """Read the landed topic on from its stored positions; return every message read so far."""
    follow_topic(spark, inbox, FEED, IDENTITY, root, lambda messages, batch_id: None)
    return AppendTable(spark, f"{root}/messages").read(FEED).select(*IDENTITY, "arrival", F.col("line").alias("value"))


def run_word_count_table(spark: SparkSession, inbox: str, root: str) -> DataFrame:
    """Keep counts of space-separated words in a table keyed by word; return the table."""
    table = KeyedTable(spark, f"{root}/word_counts", ["word"])

    def handle(messages: DataFrame, batch_id: int) -> None:
        table.upsert(count_per_key(tokens(messages.where("topic = 'words'"), sep=" "), ["word"], "ct"), batch_id, add=("ct",))

    follow_topic(spark, inbox, MESSAGE, ["topic", *IDENTITY], root, handle)
    return table.read("word string, ct bigint")


def run_computed_event_time(spark: SparkSession, inbox: str, root: str) -> DataFrame:
    """Landed CSV lines as typed readings with ``rt`` and a 1 s watermark on it; return the rows so far."""
    lines = runner.read_landed(spark, inbox, READING_FILES_SCHEMA)
    timed = with_event_time(read_reading_files(lines, on_error="quarantine").readings, "ts", "1 second", "rt")
    runner.run_available(timed.writeStream.format("parquet").option("path", f"{root}/rows")
                         .option("checkpointLocation", f"{root}/checkpoints/rows").outputMode("append"))
    return spark.read.parquet(f"{root}/rows")
