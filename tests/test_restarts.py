"""Messages and batches that come late, twice or again after a stop, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from keelstream.functions.udfs import with_task_index
from keelstream.operators import alerts
from keelstream.plans.landing import readings_landing_job, sensor_monitor_job, topic_lines_job
from keelstream.sinks.files import read_csv, write_csv
from keelstream.sinks.jdbc import mysql_upsert_statement
from keelstream.sinks.store import AppendTable, KeyedTable
from keelstream.sources.readings import parse_json_readings
from keelstream.streaming import jobs, positions

NOON = dt.datetime(2026, 3, 2, 12)


def feed(spark, rows, path):
    data = [(s, o, NOON + dt.timedelta(minutes=m), None, line) for s, o, m, line in rows]
    spark.createDataFrame(data, "slot int, msg_offset long, arrival timestamp, msg_key string, line string").coalesce(1).write.mode("append").parquet(path)


def test_stream_keeps_late_messages_and_drops_old_copies(spark, tmp_path):
    inbox, root = f"{tmp_path}/inbox/one", f"{tmp_path}/out"
    feed(spark, [(0, 1, 0, "a,1,2"), (0, 2, 40, "a,2,3")], inbox)
    jobs.run_topic_lines(spark, f"{tmp_path}/inbox/*", root)
    feed(spark, [(1, 1, 5, "late,3,4"), (0, 1, 0, "a,1,2"), (0, 3, 41, "a,4,5")], inbox)
    jobs.run_topic_lines(spark, f"{tmp_path}/inbox/*", root)
    got = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/messages").collect()
    assert sorted((r.slot, r.msg_offset) for r in got) == [(0, 1), (0, 2), (0, 3), (1, 1)]


def test_next_batch_adds_only_what_is_new(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    landed = readings_landing_job(spark, base, f"{tmp_path}/a").count()
    assert readings_landing_job(spark, base, f"{tmp_path}/a", batch_id=1).count() == landed
    lines = topic_lines_job(spark, base, f"{tmp_path}/b").count()
    assert topic_lines_job(spark, base, f"{tmp_path}/b").count() == lines
    sensor_monitor_job(spark, base, f"{tmp_path}/c")
    alerts = AppendTable(spark, f"{tmp_path}/c/alerts")
    first = alerts.read().count()
    sensor_monitor_job(spark, base, f"{tmp_path}/c")
    assert alerts.read().count() == first > 0


@pytest.mark.parametrize(("payload", "want"), [
    ('{"id":"a","ts":12,"temp":1.5}', (12, 1.5)), ('{"id":"a","ts":"12.0","temp":"1.5e1"}', (12, 15.0)), ('{"id":"a","ts":12.0,"temp":1.5e1}', (12, 15.0)),
    ('{"id":"a","ts":"\\t12 ","temp":"\\t-3\\n"}', (12, -3.0)), (' {"temp":30,"x":[1],"ts":"1","id":"a"}\n', (1, 30.0)),
    ('{"id":"a","ts":1,"temp":2} junk', None), ('{"id":"a","ts":1,"temp":2}{"id":"b","ts":1,"temp":2}', None), ('{"id":"a","ts":1,"temp":2},{}', None),
    ('[{"id":"a","ts":1,"temp":2}]', None), ('{"id":"a","ts":12.5,"temp":2}', None), ('{"id":"a","ts":true,"temp":2}', None), ('{"id":"a","ts":1,"temp":null}', None), (None, None)])
def test_json_rules(spark, payload, want):
    df = spark.createDataFrame([(0, 1, payload)], "slot int, msg_offset long, payload string")
    parsed = parse_json_readings(df)
    assert [(r.ts, r.temp) for r in parsed.readings.collect()] == ([want] if want else [])
    assert parsed.quarantine.count() == (want is None)


def test_csv_keeps_blanks_and_mysql_has_its_own_upsert(spark, tmp_path):
    write_csv(spark.createDataFrame([(" a ", 1)], "id string, n int"), f"{tmp_path}/csv", ["id", "n"])
    assert read_csv(spark, f"{tmp_path}/csv", "id string, n int").first().id == " a "
    assert mysql_upsert_statement("t", "s1", ["id"], ["id", "v"]) == "INSERT INTO t (id, v) SELECT id, v FROM s1 s ON DUPLICATE KEY UPDATE v = s.v"


def test_task_setup_and_teardown_run(spark, tmp_path):
    df = spark.createDataFrame([("a",)], "id string").coalesce(1)
    got = with_task_index(df, ["id"], lambda task: tmp_path / f"started-{task}", lambda path: path.touch()).collect()
    assert [tuple(r) for r in got] == [(0, "a")] and (tmp_path / "started-0").exists()


def test_monitor_stopped_between_a_rise_and_its_fall(spark, tmp_path):
    """Made-up sensors: ``a`` falls 4 s after its rise, ``b`` never does and goes silent."""
    inbox, root = f"{tmp_path}/inbox/one", f"{tmp_path}/out"
    seconds = lambda n: n / 60
    feed(spark, [(0, 1, seconds(0), "a,1,5"), (0, 2, seconds(1), "b,1,5"), (0, 3, seconds(2), "junk")], inbox)
    jobs.run_sensor_monitor(spark, f"{tmp_path}/inbox/*", root)
    assert AppendTable(spark, f"{root}/alerts").read().count() == 0
    feed(spark, [(0, 4, seconds(4), "a,2,3"), (0, 3, seconds(2), "junk"), (0, 5, seconds(30), "c,2,3")], inbox)
    counts = jobs.run_sensor_monitor(spark, f"{tmp_path}/inbox/*", root)
    assert {tuple(r) for r in counts.select("id", "count").collect()} == {("a", 2), ("b", 1), ("c", 1)}
    fired = AppendTable(spark, f"{root}/alerts").read().select("id", "fire_time").collect()
    assert [tuple(r) for r in fired] == [("b", NOON + dt.timedelta(seconds=11))]


def test_positions_grow_with_gaps_only(spark):
    slot = ["slot"]
    rows = lambda offsets: spark.createDataFrame([(s, o) for s, o in offsets], "slot int, msg_offset long")
    first = [(0, k) for k in range(2000)] + [(0, 5)] + [(1, k) for k in range(100) if k % 10] + [(2, 7)]
    read = positions.offsets_read(rows(first), slot)
    table = lambda df: sorted(tuple(r) for r in df.collect())
    assert table(read) == [(0, 0, 1999)] + [(1, 10 * k + 1, 10 * k + 9) for k in range(10)] + [(2, 7, 7)]
    late = [(0, 1999), (0, 2001), (1, 10), (1, 11), (1, 100), (3, 0)]
    new = positions.not_yet_read(rows(late), read, slot)
    assert table(new) == [(0, 2001), (1, 10), (1, 100), (3, 0)]
    both = positions.joined_up(read.unionByName(positions.offsets_read(new, slot)), slot)
    assert table(both)[:4] == [(0, 0, 1999), (0, 2001, 2001), (1, 1, 19), (1, 21, 29)] and table(both)[-3:] == [(1, 91, 100), (2, 7, 7), (3, 0, 0)]
    assert json.loads(positions.starting_offsets(both, "sensors")) == {"sensors": {"0": 2000, "1": 20, "2": 8, "3": 1}}


def test_upsert_leaves_untouched_parts_as_they_are(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["k"], parts=8)
    table.upsert(spark.range(100).selectExpr("id as k", "1L as n", "'a' as v"), 0)
    before = table.files()
    assert len(before) == 8
    table.upsert(spark.createDataFrame([(5, 2, "b")], "k long, n long, v string"), 1, add=("n",))
    after = table.files()
    assert sum(before[p] != after[p] for p in before) == 1
    table.upsert(spark.createDataFrame([(5, 2, "b")], "k long, n long, v string"), 1, add=("n",))
    assert {tuple(r) for r in table.read().collect()} == {(k, 1, "a") for k in range(100) if k != 5} | {(5, 3, "b")}
    table.upsert(spark.createDataFrame([], "k long, n long, v string"), 2)
    assert table.files() == after and table.read().count() == 100


def replayed(rows, wait):
    """The no-drop rules, row by row."""
    fired, last, due = [], {}, {}
    for _, t, key, value in rows:
        if due.get(key) is not None and due[key] <= t:
            fired.append((key, due.pop(key)))
        if key not in last or value > last[key]:
            due[key] = due.get(key) or t + wait
        elif value < last[key]:
            due.pop(key, None)
        last[key] = value
    return sorted([*fired, *due.items()])


@pytest.mark.parametrize("steps", [(1,), (0, 1), (1, 1, 1, 1, 1, 1, 0, -9)])
def test_no_drop_alerts_of_sensors_that_rise_for_long(spark, steps):
    rng, t, value, rows = random.Random(len(steps)), 1000, {"a": 0, "b": 0}, []
    for k in range(3000):
        t, key = t + rng.choice([0, 1, 1, 2, 25]), rng.choice("aab")
        value[key] += rng.choice(steps)
        rows.append((k, t, key, float(value[key])))
    df = spark.createDataFrame(rows, "seq long, t long, id string, temp double").withColumn("clock", F.timestamp_seconds("t"))
    out = alerts.no_drop_alerts(df, ["id"], ["seq"], F.floor(F.unix_seconds("clock") / 60), "clock", 10)
    assert "Python" not in (plan := out._jdf.queryExecution().executedPlan().toString()) and "Pandas" not in plan
    assert sorted((r.id, r.t) for r in out.select("id", F.unix_seconds("fire_time").alias("t")).collect()) == replayed(rows, 10)
