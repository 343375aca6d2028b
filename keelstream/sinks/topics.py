"""Message sinks shaped for a Kafka topic.

A message is a ``value`` string and an optional ``key``.  ``write_messages``
sends them through Spark's Kafka writer when ``bootstrap_servers`` is given
(``acks=all``: every in-sync replica acknowledges) and otherwise writes them
to a folder-backed topic, one Parquet folder per batch id, so a retried batch
replaces its own messages instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.sinks.store import AppendTable


def json_messages(df: DataFrame, fields: list[str]) -> DataFrame:
    """One unkeyed message per row: ``value`` = a JSON object of ``fields``."""
    return df.select(F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"))


def raw_messages(df: DataFrame, col: str = "line") -> DataFrame:
    """One unkeyed message per row carrying ``col`` unchanged (null stays null)."""
    return df.select(F.col(col).alias("value"))


def write_messages(messages: DataFrame, topic: str, batch_id: int, bootstrap_servers: str | None = None,
                   folder: str | None = None) -> None:
    if bootstrap_servers:
        (messages.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "all")
         .option("topic", topic)
         .save())
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder for the topic")
    AppendTable(messages.sparkSession, f"{folder.rstrip('/')}/{topic}").append(messages, batch_id)
