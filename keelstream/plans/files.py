"""Jobs over landed reading files and the JSON topic, and the union of all reading sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators import aggregates, routing
from keelstream.plans.inputs import feed_readings, file_readings, json_readings
from keelstream.sinks.store import valid_rows
from keelstream.sources.files import with_event_time
from keelstream.sources.readings import parse_json_readings, read_reading_files
from keelstream.sources.tables import file_lines, read_table

FILE_KEY = ["file", "line_no"]


def read_reading_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed lines: file, line_no, id, ts, temp; the others go to a quarantine table."""
    parsed = read_reading_files(file_lines(spark, base_dir), on_error="tag").readings
    return valid_rows(parsed, "line", "reading_files").select(*FILE_KEY, "id", "ts", "temp")


def invalid_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines set aside (header or truncated lines), with file, line_no, line and reason."""
    return read_reading_files(file_lines(spark, base_dir), on_error="quarantine").quarantine


def computed_event_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The file readings with ``rt`` = ts as a UTC timestamp and a watermark 1 s behind it."""
    return with_event_time(file_readings(spark, base_dir))


def csv_max_per_sensor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum temp per sensor over the file readings, through a temp view and SQL."""
    file_readings(spark, base_dir).createOrReplaceTempView("reading_files_typed")
    return spark.sql("SELECT id, max(temp) AS max_temp FROM reading_files_typed GROUP BY id")


def split_select_job(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """File readings labelled high or low; ``routing.select_branch`` gives each branch."""
    return routing.label_high_low(file_readings(spark, base_dir), threshold, out="label")


def parse_json_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid JSON readings: slot, msg_offset, arrival, id, ts, temp; bad messages go to a quarantine table."""
    messages = read_table(spark, base_dir, "sensor_json").select("slot", "msg_offset", "arrival", "payload")
    parsed = valid_rows(parse_json_readings(messages, on_error="tag").readings, "payload", "sensor_json", once=True)
    return parsed.select("slot", "msg_offset", "arrival", "id", "ts", "temp")


def json_topic_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum temp per sensor over the JSON topic."""
    return aggregates.max_per_key(json_readings(spark, base_dir), ["id"], "temp", "max_temp")


def group_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor over the JSON topic."""
    return aggregates.count_per_key(json_readings(spark, base_dir), ["id"], "count")


def tagged_readings(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Readings of every source with ``source`` and ``src_ref`` (its message or file line)."""
    ref = F.concat_ws(":", F.col("slot").cast("string"), F.col("msg_offset").cast("string"))
    fref = F.concat_ws(":", F.col("file"), F.col("line_no").cast("string"))
    cols = ["id", "ts", "temp"]
    return {
        "feed": feed_readings(spark, base_dir).select(F.lit("feed").alias("source"), ref.alias("src_ref"), *cols),
        "json": json_readings(spark, base_dir).select(F.lit("json").alias("source"), ref.alias("src_ref"), *cols),
        "file": file_readings(spark, base_dir).select(F.lit("file").alias("source"), fref.alias("src_ref"), *cols),
    }


def union_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the line topic, the JSON topic and the files together, duplicates kept."""
    parts = tagged_readings(spark, base_dir)
    return routing.union_all(*[p.select("id", "ts", "temp", "source") for p in parts.values()])
