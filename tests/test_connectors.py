"""File sources, the database statement, client writers and stream forms of stateless jobs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from compare import rows_of_spark
from keelstream.session import work_path
from keelstream.sinks import clients, jdbc
from keelstream.sources import files
from keelstream.streaming import runner
from keelstream.streaming.windows import window_counts_stream


def test_lines_and_csv_tables(spark):
    folder = work_path(spark, "csv_in", unique=True)
    # Made-up sensor lines for the reader.
    spark.createDataFrame([("probe_a,1700000001,12.5",), ("probe_b,1700000002,-3.0",)], "v string") \
        .coalesce(1).write.text(folder)
    assert sorted(r.line for r in files.read_lines(spark, folder).collect()) == [
        "probe_a,1700000001,12.5", "probe_b,1700000002,-3.0"]
    t = files.csv_table(spark, folder, "id string, ts bigint, temp double", view="sensor_csv")
    assert spark.sql("SELECT max(temp) AS m FROM sensor_csv").first().m == 12.5
    timed = files.with_event_time(t)
    assert timed.where("rt = timestamp'2023-11-14 22:13:21'").count() == 1


def test_merge_statement():
    sql = jdbc.merge_statement("sensor_counts", "sensor_counts_staging", ["id"], ["id", "ct"])
    assert sql == ("MERGE INTO sensor_counts t USING sensor_counts_staging s ON (t.id = s.id) "
                   "WHEN MATCHED THEN UPDATE SET ct = s.ct WHEN NOT MATCHED THEN INSERT (id, ct) VALUES (s.id, s.ct)")


def test_checked_rows_reject_before_writing(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 2.0), ("x" * 21, 3.0), ("b", None)], "id string, temp double")
    ok, bad = jdbc.checked_rows(df, ["id", "temp"], {"id": 20})
    assert rows_of_spark(ok) == [("a", 1.0)] and bad.count() == 3


def test_client_writer_sends_every_row_once(spark):
    out = work_path(spark, "client_out", unique=True)
    os.makedirs(out, exist_ok=True)

    def open_client():
        import uuid

        return open(os.path.join(out, f"{uuid.uuid4().hex}.jsonl"), "w")

    def send(client, batch):
        for row in batch:
            client.write(json.dumps(row) + "\n")

    df = spark.range(1000).select(F.lit("Sensor").alias("hash"), F.col("id").cast("string").alias("field"))
    clients.write_partitions(df.repartition(4), open_client, send, lambda c: c.close(), batch_size=64)
    fields = [json.loads(line)["field"] for name in os.listdir(out) for line in open(os.path.join(out, name))]
    assert sorted(fields) == sorted(str(i) for i in range(1000))


def test_window_counts_stream_equals_batch_when_nothing_is_late(spark):
    inbox = work_path(spark, "win_in", unique=True)
    root = work_path(spark, "win", unique=True)
    rows = [("a", t, 1.0) for t in (0, 1, 4, 5, 9)] + [("b", 3, 2.0)]
    spark.createDataFrame(rows, "id string, ts long, temp double").write.parquet(f"{inbox}/part=1")
    stream = runner.read_landed(spark, f"{inbox}/*", "id string, ts long, temp double")
    q = window_counts_stream(stream, ["id"], 5, delay="0 seconds")
    runner.run_available(q.writeStream.format("parquet").option("path", f"{root}/out")
                         .option("checkpointLocation", f"{root}/ck").outputMode("append"))
    spark.createDataFrame([("a", 100, 1.0)], "id string, ts long, temp double").write.parquet(f"{inbox}/part=2")
    runner.run_available(q.writeStream.format("parquet").option("path", f"{root}/out")
                         .option("checkpointLocation", f"{root}/ck").outputMode("append"))
    got = sorted((r.id, r["count"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("a", 2), ("a", 3), ("b", 1)]
