"""Plans: built-in expressions stay in the JVM, scans read only needed columns, no window sorts a whole key."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keelstream.operators.scan import WHOLE_KEY
from keelstream.operators.windows import sessions, watermarked_sessions
from keelstream.plans import analytics, landing, sensors, user_functions, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_builtin_jobs_run_no_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for job in (sensors.rolling_max_job, sensors.slide_event_job, sensors.lateness_tumble_job,
                words.batch_word_count_job, words.count_slide_job, sensors.session_event_job,
                user_functions.udtf_split_job, user_functions.udaf_avg_job):
        text = plan(job(spark, base))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(sensors.filter_threshold_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "msg_key" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_landing_reads_each_source_once(spark, data_dir):
    text = plan(landing.landing_rows(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("FileScan parquet") == 3


def test_running_windows_are_bucketed(spark, data_dir):
    text = plan(sensors.over_arrival_job(spark, os.path.join(data_dir, "sf0.001")))
    windows = [line for line in text.splitlines() if "Window [" in line]
    # Row-level windows run per (key, bucket); the others run over per-bucket or per-super-bucket totals.
    assert windows and all("_scan_bucket" in line or "_scan_super" in line for line in windows)


def test_corrections_need_no_second_scan(spark, data_dir):
    """Readings get their watermark once, and a window's corrections follow from its counts."""
    text = plan(sensors.lateness_tumble_job(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("FileScan parquet") <= 3 and "Window [" in text


def test_top_n_limits_before_shuffle(spark, data_dir):
    text = plan(sensors.top_n_per_key_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text


def test_sensor_history_shuffles_seconds_once(spark):
    """One shuffle puts the seconds by sensor, two join them to the readings."""
    readings = spark.range(200).selectExpr("concat('s', id % 9) AS id", "id AS ts", "double(id) AS temp")
    text = plan(analytics.with_sensor_history(readings, spark.range(200).selectExpr("concat('s', id % 9) AS id", "id AS ts", "1L AS n", "double(id) AS top")))
    assert text.count("Exchange hashpartitioning") <= 3


def test_sessions_shuffle_rows_once(spark):
    """Both scans find a sensor's rows in one place; only the sessions are shuffled after that."""
    rows = spark.range(200).selectExpr("concat('s', id % 9) AS id", "id AS ts")
    text = plan(sessions(rows, ["id"], F.col("ts") * 1_000_000, 5, F.lit(WHOLE_KEY)))
    assert text.count("Exchange hashpartitioning") == 2


def test_sessions_are_merged_with_open_ones_in_one_aggregate(spark):
    """Rows are shuffled to be counted per second and to be scanned, then the sessions are."""
    rows = spark.range(200).selectExpr("concat('s', id % 9) AS id", "id AS ts", "id - 2 AS wm")
    held = spark.range(3).selectExpr("concat('s', id) AS id", "timestamp_seconds(0) AS session_start", "timestamp_seconds(9) AS session_end", "2L AS count")
    text = plan(watermarked_sessions(rows, ["id"], 5, F.lit(WHOLE_KEY), before=held))
    assert text.count("Exchange hashpartitioning") == 3
