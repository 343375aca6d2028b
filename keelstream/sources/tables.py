"""Reading the landed topic and file tables.

A topic message is identified by its position (``slot``, ``msg_offset``, and
``topic`` where several topics share a table).  Brokers deliver some messages
twice; the copies are identical rows, so one hash aggregate over the row keeps
each message once.  That aggregate is combined map-side, so a hot slot never
lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SENSOR_COLUMNS = ["slot", "msg_offset", "arrival", "msg_key", "line"]
JSON_COLUMNS = ["slot", "msg_offset", "arrival", "payload"]
WORD_COLUMNS = ["topic", "slot", "msg_offset", "arrival", "line"]
FILE_COLUMNS = ["file", "line_no", "line"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def topic_files(base_dir: str, name: str) -> str:
    """The files of a table as a stream source: a pattern, as a stream takes a single file only by pattern."""
    return f"{base_dir.rstrip('/')}/{name}.parquet*"


def messages(df: DataFrame, identity: list[str]) -> DataFrame:
    """Each message once.

    Copies share their identity columns and are equal rows, so a ``distinct``
    over the message's columns keeps one of each; it plans as a hash
    aggregate with a map-side combine.  ``identity`` names the columns that
    must hold the message position.
    """
    missing = [c for c in identity if c not in df.columns]
    if missing:
        raise ValueError(f"identity columns {missing} are not in the table")
    return df.distinct()


def sensor_messages(spark: SparkSession, base_dir: str, table: str = "sensor_feed") -> DataFrame:
    """The sensor line topic, one row per message: slot, msg_offset, arrival, msg_key, line."""
    return messages(read_table(spark, base_dir, table).select(*SENSOR_COLUMNS), ["slot", "msg_offset"])


def json_messages(spark: SparkSession, base_dir: str, table: str = "sensor_json") -> DataFrame:
    """The JSON sensor topic, one row per message: slot, msg_offset, arrival, payload."""
    return messages(read_table(spark, base_dir, table).select(*JSON_COLUMNS), ["slot", "msg_offset"])


def word_messages(spark: SparkSession, base_dir: str, topic: str | None = None, table: str = "word_feed") -> DataFrame:
    """The word-line topics, one row per message; ``topic`` keeps one of them."""
    df = read_table(spark, base_dir, table).select(*WORD_COLUMNS)
    if topic is not None:
        df = df.where(df.topic == topic)
    return messages(df, ["topic", "slot", "msg_offset"])


def file_lines(spark: SparkSession, base_dir: str, table: str = "reading_files") -> DataFrame:
    """Landed reading files as (file, line_no, line); every row is a distinct line."""
    return read_table(spark, base_dir, table).select(*FILE_COLUMNS)
