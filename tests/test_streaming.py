"""Streams equal their batch forms, across a stop and a restart from the checkpoints."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from compare import duck, multiset_diff, rows_of_duck, rows_of_spark
from keelstream.plans import inputs, landing, words
from keelstream.plans.reference_sql import reference_sql
from keelstream.session import work_path
from keelstream.sinks.store import AppendTable, KeyedTable
from keelstream.sources.tables import read_table
from keelstream.sources.readings import parse_readings
from keelstream.streaming import event_time, jobs, runner, sensors, word_counts, word_windows

CUT = "2026-03-02 09:00:00"


def _land(df, folder, part):
    df.write.mode("overwrite").parquet(f"{folder}/part={part}")


def _halves(spark, base, table, time_col="arrival"):
    df = read_table(spark, base, table)
    cut = F.lit(CUT).cast("timestamp")
    return df.where(F.col(time_col) < cut), df.where(F.col(time_col) >= cut)


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(("name", "table", "run"), [
    ("live_readings", "sensor_feed", sensors.run_live_readings),
    ("reading_count_windows", "sensor_feed", sensors.run_reading_count_windows),
    ("no_drop_alert_stream", "sensor_feed", sensors.run_no_drop_alerts),
    ("lateness_tumble_stream", "sensor_feed", sensors.run_lateness_windows),
    ("top_temps_live", "sensor_feed", sensors.run_top_temps),
    ("word_windows_live", "word_feed", word_windows.run_word_windows),
    ("running_word_count", "word_feed", word_counts.run_running_counts)])
def test_following_job_across_batches_and_a_restart(spark, base, name, table, run):
    root = work_path(spark, "follow", name, unique=True)
    first, second = _halves(spark, base, table)
    early = F.col("arrival") < F.lit("2026-03-02 08:30:00").cast("timestamp")
    _land(first.where(early).coalesce(1), f"{root}/inbox", 1)
    _land(first.where(~early).coalesce(1), f"{root}/inbox", 2)
    run(spark, f"{root}/inbox/*", root, 1)
    _land(second.coalesce(1), f"{root}/inbox", 3)
    run(spark, f"{root}/inbox/*", root, 1)
    got = rows_of_spark(run(spark, f"{root}/inbox/*", root, 1))
    want = rows_of_duck(duck(base), reference_sql()[name])
    assert want and multiset_diff(got, want) == ([], [])


def test_sensor_monitor_stream_equals_batch(spark, base):
    root = work_path(spark, "stream_monitor", unique=True)
    first, second = _halves(spark, base, "sensor_feed")
    _land(first, f"{root}/inbox", 1)
    jobs.run_sensor_monitor(spark, f"{root}/inbox/*", root)
    _land(second, f"{root}/inbox", 2)
    jobs.run_sensor_monitor(spark, f"{root}/inbox/*", root)
    jobs.run_sensor_monitor(spark, f"{root}/inbox/*", root)
    counts = sorted(rows_of_spark(KeyedTable(spark, f"{root}/counts", ["id"]).read()))
    once_root = work_path(spark, "monitor_once", unique=True)
    assert counts == sorted(rows_of_spark(landing.sensor_monitor_job(spark, base, path=once_root)))
    stopped, once = (AppendTable(spark, f"{r}/alerts").read() for r in (root, once_root))
    want = rows_of_duck(duck(base), reference_sql()["no_drop_alert_stream"])
    assert want and multiset_diff(rows_of_spark(stopped.select("id", "fire_time")), want) == ([], [])
    assert multiset_diff(rows_of_spark(once.select("id", "fire_time")), want) == ([], [])


def test_landing_stream_restart_adds_nothing_twice(spark, base):
    root = work_path(spark, "stream_landing", unique=True)
    parts = {"feed": _halves(spark, base, "sensor_feed"), "json": _halves(spark, base, "sensor_json")}
    files = read_table(spark, base, "reading_files")
    names = sorted(r.file for r in files.select("file").distinct().collect())
    half = names[len(names) // 2]
    parts["file"] = (files.where(F.col("file") < half), files.where(F.col("file") >= half))
    for i in (0, 1):
        for source, halves in parts.items():
            _land(halves[i], f"{root}/inbox/{source}", i + 1)
        out = jobs.run_landing(spark, f"{root}/inbox/feed/*", f"{root}/inbox/json/*", f"{root}/inbox/file/*", root)
    again = jobs.run_landing(spark, f"{root}/inbox/feed/*", f"{root}/inbox/json/*", f"{root}/inbox/file/*", root)
    want = sorted(rows_of_spark(landing.readings_landing_job(spark, base)))
    assert sorted(rows_of_spark(out)) == want == sorted(rows_of_spark(again))


def test_topic_lines_resume_from_positions(spark, base):
    root = work_path(spark, "stream_topic", unique=True)
    first, second = _halves(spark, base, "sensor_feed")
    _land(first, f"{root}/inbox", 1)
    jobs.run_topic_lines(spark, f"{root}/inbox/*", root)
    _land(second, f"{root}/inbox", 2)
    got = jobs.run_topic_lines(spark, f"{root}/inbox/*", root)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(landing.topic_lines_job(spark, base)))
    positions = AppendTable(spark, f"{root}/positions").read_previous(10**6, "slot int, first bigint, last bigint").collect()
    offsets = {(r.slot, r.msg_offset) for r in read_table(spark, base, "sensor_feed").collect()}
    assert {(r.slot, o) for r in positions for o in range(r.first, r.last + 1)} == offsets
    assert all((r.slot, r.last + 1) not in offsets for r in positions), "a stretch without a gap is one row"


def test_word_count_table_stream_restart(spark, base):
    from keelstream.plans import outputs

    root = work_path(spark, "stream_word_table", unique=True)
    first, second = _halves(spark, base, "word_feed")
    _land(first, f"{root}/inbox", 1)
    jobs.run_word_count_table(spark, f"{root}/inbox/*", root)
    _land(second, f"{root}/inbox", 2)
    got = jobs.run_word_count_table(spark, f"{root}/inbox/*", root)
    again = jobs.run_word_count_table(spark, f"{root}/inbox/*", root)
    want = sorted(rows_of_spark(outputs.word_count_table_job(spark, base)))
    assert sorted(rows_of_spark(got)) == want == sorted(rows_of_spark(again))


def test_grouped_aggregates_run_on_streams(spark, base):
    from keelstream.operators import aggregates
    root = work_path(spark, "stream_minmax", unique=True)
    first, second = _halves(spark, base, "sensor_feed")
    # One file per half, read one per micro-batch: files land in arrival order, as a topic delivers them.
    _land(first.coalesce(1), f"{root}/inbox", 1)
    _land(second.coalesce(1), f"{root}/inbox", 2)
    messages = runner.read_landed(spark, f"{root}/inbox/*", sensors.FEED, 1).dropDuplicates(["slot", "msg_offset"])
    stream = parse_readings(messages, on_error="quarantine").readings
    mm = aggregates.min_max_per_key(stream, ["id"])
    table = KeyedTable(spark, f"{root}/minmax", ["id"])
    runner.run_available(mm.writeStream.outputMode("update").option("checkpointLocation", f"{root}/ck")
                         .foreachBatch(lambda b, i: table.upsert(b, i)))
    want = sorted(rows_of_spark(aggregates.min_max_per_key(inputs.feed_readings(spark, base), ["id"])))
    assert sorted(rows_of_spark(table.read())) == want


def test_computed_event_time_stream_keeps_every_row(spark, base):
    from keelstream.plans import files as file_jobs

    root = work_path(spark, "stream_rt", unique=True)
    _land(read_table(spark, base, "reading_files"), f"{root}/inbox", 1)
    got = jobs.run_computed_event_time(spark, f"{root}/inbox/*", root)
    cols = ["file", "line_no", "id", "ts", "temp", "rt"]
    assert sorted(rows_of_spark(got.select(*cols))) == sorted(
        rows_of_spark(file_jobs.computed_event_time_job(spark, base).select(*cols)))


def replayed_sessions(readings, gap, delay):
    """Sessions reading by reading: (id, start, end, count), and the last watermark."""
    open_, closed, newest = [], [], None
    for key, ts in readings:
        wm = None if newest is None else newest - delay
        if wm is not None:
            closed += [s for s in open_ if s[2] + gap <= wm]
            open_ = [s for s in open_ if s[2] + gap > wm]
        if wm is None or ts + gap > wm:
            near = [s for s in open_ if s[0] == key and s[1] - gap <= ts <= s[2] + gap]
            open_ = [s for s in open_ if s not in near]
            open_.append((key, min([ts, *[s[1] for s in near]]), max([ts, *[s[2] for s in near]]), 1 + sum(s[3] for s in near)))
        newest = ts if newest is None else max(ts, newest)
    return sorted((k, a, b + gap, n) for k, a, b, n in closed + open_), newest - delay


def test_event_time_results_come_out_once_they_are_final(spark):
    """Made-up readings, out of order and in four batches; sensor ``c`` goes silent early."""
    rng, now, rows = random.Random(7), 100, []
    for k in range(600):
        now += rng.choice([0, 0, 1, 1, 2, 6])
        rows.append((0, k, "c" if k < 20 else rng.choice("aaab"), now - rng.choice([0, 0, 0, 1, 2, 3, 7, 12]), float(rng.randrange(50))))
    root, once = work_path(spark, "event_time", unique=True), work_path(spark, "sessions", unique=True)
    for part in range(4):
        lines = [(s, o, None, f"{i},{t},{v}") for s, o, i, t, v in rows[part * 150:part * 150 + 150]]
        df = spark.createDataFrame(lines, "slot int, msg_offset bigint, msg_key string, line string").withColumn("arrival", F.timestamp_seconds(F.col("msg_offset") + 1000))
        _land(df.coalesce(1), f"{root}/inbox", part)
        if part % 2:
            got = event_time.run_event_time_results(spark, f"{root}/inbox/*", root, 1)
    seconds = [F.unix_seconds(c).alias(c) for c in ("session_start", "session_end")]
    want, watermark = replayed_sessions([(r[2], r[3]) for r in rows], 5, 2)
    assert sorted(tuple(r) for r in got.where("kind = 'session'").select("id", *seconds, "count").collect()) == [s for s in want if s[2] <= watermark]
    everything = event_time.run_sessions(spark, f"{root}/inbox/*", once, ended=True).select("id", *seconds, "count")
    assert sorted(tuple(r) for r in everything.collect()) == want

    kept, newest = [], None
    for _, o, i, t, v in rows:
        if newest is None or t > newest - 2:
            kept.append((o, i, t, v))
        newest = t if newest is None else max(t, newest)
    upto = lambda i, t: [v for _, j, u, v in kept if j == i and u <= t]
    totals = sorted((o, i, t, len(upto(i, t)), max(upto(i, t))) for o, i, t, _ in kept if t <= watermark)
    assert sorted(tuple(r) for r in got.where("kind = 'total'").select("msg_offset", "id", "ts", "count", "max_temp").collect()) == totals


def test_delayed_timer_stream_matches_batch_up_to_the_watermark(spark, base):
    from keelstream.plans import words
    from keelstream.streaming.timers import delayed_timer_stream

    root = work_path(spark, "stream_timer", unique=True)
    runner.use_rocksdb_state(spark)
    first, second = _halves(spark, base, "word_feed")
    _land(first.where("topic = 'words'").coalesce(1), f"{root}/inbox", 1)
    _land(second.where("topic = 'words'").coalesce(1), f"{root}/inbox", 2)
    stream = runner.read_landed(spark, f"{root}/inbox/*", word_counts.MESSAGE, 1).dropDuplicates(["topic", "slot", "msg_offset"])
    runner.run_available(delayed_timer_stream(stream).writeStream.format("parquet").option("path", f"{root}/out")
                         .option("checkpointLocation", f"{root}/ck").outputMode("append"))
    got = rows_of_spark(spark.read.parquet(f"{root}/out").select("kind", "line", "time"))
    want = rows_of_spark(words.delayed_timer_job(spark, base))
    assert sorted(r for r in got if r[0] == "row") == sorted(r for r in want if r[0] == "row")
    timers = [r for r in got if r[0] == "timer"]
    assert timers and len(timers) == len(set(timers)) and set(timers) <= set(r for r in want if r[0] == "timer")


def test_event_time_steps_read_the_watermark(spark, tmp_path):
    """Each step gets readings with their watermark from a table, not a scan to run again."""
    # Lines made up for the test.
    lines = spark.range(6).selectExpr("0 AS slot", "id AS msg_offset", "timestamp_seconds(id) AS arrival", "'a' AS msg_key", "concat('a,', id * 3, ',1.5') AS line")
    lines.selectExpr("int(slot) AS slot", "msg_offset", "arrival", "msg_key", "line").write.parquet(f"{tmp_path}/inbox/part=1")
    seen = []

    def step(timed, watermark, batch_id):
        plan = timed._jdf.queryExecution().executedPlan().toString()
        seen.append((watermark, "Window" in plan, sorted((r.ts, r.wm) for r in timed.where("wm is not null").collect())))

    event_time.follow_event_time(spark, f"{tmp_path}/inbox/*", f"{tmp_path}/job", [step])
    assert seen == [(13, False, [(3 * i, 3 * i - 5) for i in range(1, 6)])]
