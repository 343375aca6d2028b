"""Each job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import duck, multiset_diff, rows_of_duck, rows_of_spark
from keelstream.plans import analytics, files, landing, outputs, sensors, user_functions, words
from keelstream.plans.reference_sql import reference_sql

JOBS = {
    "readings_landing": landing.readings_landing_job,
    "window_count_upsert": outputs.window_count_upsert_job,
    "topic_lines": landing.topic_lines_job,
    "parse_readings": sensors.parse_readings_job,
    "parse_json_readings": files.parse_json_readings_job,
    "read_reading_files": files.read_reading_files_job,
    "computed_event_time": files.computed_event_time_job,
    "processing_time_column": sensors.processing_time_job,
    "line_lengths": words.line_lengths_job,
    "flat_map_tokens": words.flat_map_tokens_job,
    "filter_contains": words.filter_contains_job,
    "filter_threshold": sensors.filter_threshold_job,
    "sensor_monitor": landing.sensor_monitor_job,
    "word_count_table": outputs.word_count_table_job,
    "word_count_documents": outputs.word_count_documents_job,
    "reading_router": sensors.reading_router_job,
    "batch_word_count": words.batch_word_count_job,
    "running_word_count": words.running_word_count_job,
    "csv_max_per_sensor": files.csv_max_per_sensor_job,
    "json_topic_max": files.json_topic_max_job,
    "reading_csv_sink": outputs.reading_csv_sink_job,
    "reading_log_append": outputs.reading_log_append_job,
    "sensor_count_upsert": outputs.sensor_count_upsert_job,
    "latest_temp_upsert": outputs.latest_temp_upsert_job,
    "latest_temp_hash": outputs.latest_temp_hash_job,
    "reading_doc_index": outputs.reading_doc_index_job,
    "reading_doc_append": outputs.reading_doc_append_job,
    "max_doc_upsert": outputs.max_doc_upsert_job,
    "line_forward": outputs.line_forward_job,
    "first_seen": words.first_seen_job,
    "over_event_time": sensors.over_event_time_job,
    "over_arrival": sensors.over_arrival_job,
    "top_n_per_key": sensors.top_n_per_key_job,
    "union_readings": files.union_readings_job,
    "connect_co_map": sensors.connect_co_map_job,
    "watermark_bounded": sensors.watermark_bounded_job,
    "watermark_ascending": sensors.watermark_ascending_job,
    "tumble_event": sensors.tumble_event_job,
    "slide_event": sensors.slide_event_job,
    "select_where": sensors.select_where_job,
    "split_select": files.split_select_job,
    "side_output": sensors.side_output_job,
    "lateral_split": sensors.lateral_split_job,
    "rolling_max": sensors.rolling_max_job,
    "rolling_max_by": sensors.rolling_max_by_job,
    "rolling_reduce": sensors.rolling_reduce_job,
    "group_min_max": sensors.group_min_max_job,
    "group_count": files.group_count_job,
    "group_multi_key": sensors.group_multi_key_job,
    "keyed_counter": words.keyed_counter_job,
    "jump_alert": sensors.jump_alert_job,
    "no_drop_alert": sensors.no_drop_alert_job,
    "delayed_timer": words.delayed_timer_job,
    "retract_changelog": sensors.retract_changelog_job,
    "udf_scalar": user_functions.udf_scalar_job,
    "udtf_split": user_functions.udtf_split_job,
    "id_part_temps_sql": user_functions.id_part_temps_job,
    "window_counts_repaired": outputs.window_counts_repaired_job,
    "sensor_report": sensors.sensor_report_job,
    "udaf_avg": user_functions.udaf_avg_job,
    "udtaf_top2": user_functions.udtaf_top2_job,
    "slide_reduce": sensors.slide_reduce_job,
    "tumble_arrival": words.tumble_arrival_job,
    "slide_arrival": words.slide_arrival_job,
    "session_arrival": words.session_arrival_job,
    "session_event": sensors.session_event_job,
    "count_tumble": words.count_tumble_job,
    "count_slide": words.count_slide_job,
    "lateness_tumble": sensors.lateness_tumble_job,
    "lateness_slide": sensors.lateness_slide_job,
    "late_side_output": sensors.late_side_output_job,
    "lateness_report": sensors.lateness_report_job,
    "stats_changelog": sensors.stats_changelog_job,
    "window_totals_sql": sensors.window_totals_sql_job,
    "readings_analytics_landed": analytics.readings_analytics_job,
}
SQL = reference_sql()
# Folders under the test-data root: the smallest scale, and the copy with nulls and repeated rows and keys.
DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, dataset, name):
    path, con = dataset
    expected = rows_of_duck(con, SQL[name])
    got = rows_of_spark(JOBS[name](spark, path))
    only_spark, only_sql = multiset_diff(got, expected)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark}, sql-only {only_sql}"


def test_sql_and_table_forms_agree(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    for job in (sensors.select_where_job, user_functions.udf_scalar_job, user_functions.udtf_split_job, user_functions.udaf_avg_job):
        a = rows_of_spark(job(spark, path, use_sql=False))
        b = rows_of_spark(job(spark, path, use_sql=True))
        assert sorted(a) == sorted(b)
