"""Kafka topics as message tables, for clusters with the Kafka connector.

The rows have the shape of the landed topic tables (``slot`` = partition,
``msg_offset`` = offset, ``arrival`` = broker timestamp, the value as text),
so every parser and job here runs on them unchanged.  With no stored
positions the stream starts at the newest message, as consumer groups do;
the checkpoint then stores positions per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, value_col: str = "line",
                 starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """A streaming topic as slot, msg_offset, arrival, msg_key and ``value_col``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("partition").alias("slot"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias(value_col))
