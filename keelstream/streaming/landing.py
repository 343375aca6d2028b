"""Streaming landing of readings from the line topic, the JSON topic and dropped files.

Each source is followed by itself.  Each micro-batch is parsed once and written
once, valid rows to the readings table and bad ones to the quarantine table
below the batch id, so a retried batch replaces its own rows and a restart
continues after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelstream.sinks.store import AppendTable
from keelstream.sources.readings import parse_json_readings, parse_readings, read_reading_files
from keelstream.streaming.follow import follow_topic

#: Per source: its columns, a row's position, its raw text and its parser.
SOURCES: dict[str, tuple[str, list[str], str, Callable]] = {
    "feed": ("slot int, msg_offset bigint, arrival timestamp, msg_key string, line string", ["slot", "msg_offset"], "line", parse_readings),
    "json": ("slot int, msg_offset bigint, arrival timestamp, payload string", ["slot", "msg_offset"], "payload", parse_json_readings),
    "file": ("file string, line_no int, line string", ["file", "line_no"], "line", read_reading_files),
}
LANDED = "kind string, source string, src_ref string, id string, ts bigint, temp double, raw string, error string"


def land_source(spark: SparkSession, source: str, inbox: str, root: str) -> None:
    """Land what arrived in one source's ``inbox`` since the last run."""
    from keelstream.plans.landing import tagged_rows

    schema, identity, raw, parse = SOURCES[source]
    table = AppendTable(spark, f"{root}/landed/{source}")

    def handle(messages: DataFrame, batch_id: int) -> None:
        table.append(tagged_rows(parse(messages, on_error="tag").readings, source, identity, raw), batch_id, split_by="kind")

    follow_topic(spark, inbox, schema, identity, f"{root}/followed/{source}", handle)


def read_landed(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The rows of one ``kind``, 'readings' or 'quarantine', of every source."""
    feed, js, lines = (AppendTable(spark, f"{root}/landed/{s}").read(LANDED) for s in SOURCES)
    return feed.unionByName(js).unionByName(lines).where(f"kind = '{kind}'").drop("kind")
