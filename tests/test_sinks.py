"""Sinks survive retries: a repeated batch changes no keyed table and appends nothing twice."""

from __future__ import annotations

import os

from compare import rows_of_spark
from keelstream.plans import landing, outputs
from keelstream.session import work_path
from keelstream.sinks.store import AppendTable, KeyedTable


def test_a_large_part_of_a_keyed_table_is_written_by_several_tasks(spark, tmp_path):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    try:
        table = KeyedTable(spark, f"{tmp_path}/table", ["k"], parts=2)
        table.upsert(spark.range(0, 100_000, 1, 8).selectExpr("uuid() AS k", "id"), 0)
    finally:
        spark.conf.set(name, before)
    assert all(len([f for f in os.listdir(folder) if f.endswith(".parquet")]) > 1 for folder in table.files().values())
    assert table.read().agg({"id": "sum"}).first()[0] == sum(range(100_000))


def test_keyed_upsert_is_idempotent(spark):
    t = KeyedTable(spark, work_path(spark, "t", unique=True), ["k"])
    t.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"), 0)
    t.upsert(spark.createDataFrame([("b", 5), ("c", 3)], "k string, v long"), 1)
    once = sorted(rows_of_spark(t.read()))
    t.upsert(spark.createDataFrame([("b", 5), ("c", 3)], "k string, v long"), 1)
    assert sorted(rows_of_spark(t.read())) == once == [("a", 1), ("b", 5), ("c", 3)]
    assert t.upsert(spark.createDataFrame([("a", 9)], "k string, v long"), 0) is False
    assert sorted(rows_of_spark(t.read())) == once


def test_append_retry_writes_once(spark):
    t = AppendTable(spark, work_path(spark, "a", unique=True))
    batch = spark.createDataFrame([("a", 1.0), ("a", 1.0)], "id string, temp double")
    t.append(batch, 0)
    t.append(batch, 0)
    t.append(batch, 1)
    assert t.read().count() == 4


def test_repeated_batches_leave_tables_unchanged(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for job in (outputs.sensor_count_upsert_job, outputs.latest_temp_upsert_job, outputs.word_count_table_job,
                outputs.reading_log_append_job, outputs.window_count_upsert_job, landing.sensor_monitor_job,
                outputs.reading_doc_append_job, outputs.reading_csv_sink_job):
        path = work_path(spark, "repeat", unique=True)
        first = sorted(rows_of_spark(job(spark, base, path=path)))
        again = sorted(rows_of_spark(job(spark, base, path=path)))
        assert first == again, job.__name__


def test_json_messages_parse_back(spark, data_dir):
    from pyspark.sql import functions as F

    base = os.path.join(data_dir, "sf0.001")
    msgs = outputs.reading_json_topic_sink_job(spark, base)
    parsed = msgs.select(F.from_json("value", "id string, temp double").alias("m")).select("m.*")
    from keelstream.plans.inputs import feed_readings

    assert sorted(rows_of_spark(parsed)) == sorted(rows_of_spark(feed_readings(spark, base).select("id", "temp")))
    keys = msgs.select(F.explode(F.json_object_keys("value")).alias("k")).distinct()
    assert sorted(r.k for r in keys.collect()) == ["id", "temp"]


def test_hash_and_docs_read_back_as_doubles(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    hashes = {r.field: float(r.value) for r in outputs.latest_temp_hash_job(spark, base).collect()}
    docs = {r.id: float(r.temp) for r in outputs.reading_doc_index_job(spark, base).collect()}
    assert hashes == docs and hashes


def test_partition_map_task_indexes(spark, data_dir):
    from keelstream.plans.user_functions import partition_map_job
    from keelstream.plans.inputs import feed_readings

    base = os.path.join(data_dir, "sf0.001")
    out = partition_map_job(spark, base)
    n = feed_readings(spark, base).rdd.getNumPartitions()
    tasks = {r.task for r in out.select("task").distinct().collect()}
    assert tasks <= set(range(max(n, 1))) and out.count() == feed_readings(spark, base).count()


def test_quarantine_report_counts_every_bad_row(spark, data_dir):
    from keelstream.plans import inputs, sensors
    from keelstream.sources.tables import read_table

    base = os.path.join(data_dir, "odd")
    report = {(r.source, r.error): r["count"] for r in sensors.quarantine_report_job(spark, base).collect()}
    feed_msgs = read_table(spark, base, "sensor_feed").select("slot", "msg_offset").distinct().count()
    json_msgs = read_table(spark, base, "sensor_json").select("slot", "msg_offset").distinct().count()
    assert sum(v for (s, _), v in report.items() if s == "feed") == feed_msgs - inputs.feed_readings(spark, base).count()
    assert sum(v for (s, _), v in report.items() if s == "json") == json_msgs - inputs.json_readings(spark, base).count()


def test_router_and_side_outputs_partition_the_readings(spark, data_dir):
    from keelstream.plans import sensors
    from keelstream.plans.inputs import feed_readings

    base = os.path.join(data_dir, "sf0.001")
    n = feed_readings(spark, base).count()
    root = work_path(spark, "router", unique=True)
    routed = sensors.reading_router_job(spark, base, path=root)
    high = AppendTable(spark, f"{root}/routed").read_part("route=high")
    low = AppendTable(spark, f"{root}/routed").read_part("route=low")
    assert high.count() + low.count() == n == routed.count()
    assert high.where("temp <= 30").count() == 0 and low.where("temp > 30").count() == 0
    side = sensors.side_output_job(spark, base)
    assert side.count() == n and side.where("branch = 'main' AND line IS NULL").count() == 0


def test_upsert_replaces_the_row_of_a_null_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id", "part"])
    schema = "id string, part int, n long"
    table.upsert(spark.createDataFrame([("a", 1, 1), (None, 1, 1), ("b", None, 1)], schema), 0)
    table.upsert(spark.createDataFrame([(None, 1, 2), ("b", None, None), ("c", 1, 2)], schema), 1)
    assert set(map(tuple, table.read().collect())) == {("a", 1, 1), (None, 1, 2), ("b", None, None), ("c", 1, 2)}
