"""Jobs showing the user-function kinds over the sensor readings."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.functions import udfs
from keelstream.functions.process import NoDropAlert, run_keyed_process
from keelstream.plans.inputs import feed_readings
from keelstream.session import work_path
from keelstream.sources.tables import topic_files

IDENTITY = ["slot", "msg_offset"]


def udf_scalar_job(spark: SparkSession, base_dir: str, use_sql: bool = False) -> DataFrame:
    """Each reading with ``id_len`` from a registered scalar function, via SQL or the DataFrame API."""
    id_length = udfs.register_id_length(spark)
    r = feed_readings(spark, base_dir).select(*IDENTITY, "id")
    if use_sql:
        r.createOrReplaceTempView("readings_for_udf")
        return spark.sql("SELECT slot, msg_offset, id, id_length(id) AS id_len FROM readings_for_udf")
    return r.select(*IDENTITY, "id", id_length(F.col("id")).alias("id_len"))


def udtf_split_job(spark: SparkSession, base_dir: str, use_sql: bool = False) -> DataFrame:
    """Each reading joined laterally to the (pos, word, len) rows of a registered table function."""
    split = udfs.register_split_parts(spark)
    r = feed_readings(spark, base_dir).select(*IDENTITY, "id")
    if use_sql:
        r.createOrReplaceTempView("readings_for_udtf")
        return spark.sql("SELECT r.slot, r.msg_offset, r.id, t.pos, t.word, t.len "
                         "FROM readings_for_udtf r, LATERAL split_parts(r.id) t")
    return r.lateralJoin(split(F.col("id").outer())).select(*IDENTITY, "id", "pos", "word", "len")


#: Partial sums per sensor and salt, so that the user aggregate gets few rows however many a sensor sends.
MEAN_SQL = """
SELECT id, mean_of(total, n) AS avg_temp
FROM (SELECT id, sum(temp) AS total, count(temp) AS n FROM readings_for_udaf GROUP BY id, pmod(msg_offset, 16))
GROUP BY id
"""


def udaf_avg_job(spark: SparkSession, base_dir: str, use_sql: bool = False) -> DataFrame:
    """Mean temp per sensor from a user aggregate of (sum, count), via SQL or the DataFrame API."""
    readings = feed_readings(spark, base_dir)
    if use_sql:
        udfs.register_mean(spark)
        readings.createOrReplaceTempView("readings_for_udaf")
        return spark.sql(MEAN_SQL)
    return udfs.MEAN.apply(readings, ["id"], "temp", "avg_temp")


#: Parts of the sensor ids with their mean temp: a table function, then an aggregate over partial sums, then a scalar function.
PART_TEMPS_SQL = """
WITH partial AS (
  SELECT t.word, sum(r.temp) AS total, count(*) AS n
  FROM readings_for_parts r, LATERAL split_parts(r.id) t
  GROUP BY t.word, pmod(r.msg_offset, 16)),
counted AS (SELECT word, total, n, sum(n) OVER (PARTITION BY word) AS readings FROM partial)
SELECT word, id_length(word) AS len, readings, mean_of(total, n) AS avg_temp
FROM counted GROUP BY word, readings
"""


def id_part_temps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """In SQL: each part of the sensor ids with its length, its occurrences and the mean temp over them."""
    udfs.register_id_length(spark)
    udfs.register_split_parts(spark)
    udfs.register_mean(spark)
    feed_readings(spark, base_dir).createOrReplaceTempView("readings_for_parts")
    return spark.sql(PART_TEMPS_SQL)


def udtaf_top2_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two highest temps per sensor with ranks, from a user table aggregate."""
    return udfs.top_n_table_aggregate(feed_readings(spark, base_dir), ["id"], "temp", 2)


def _task_started(task: int) -> tuple[int, float]:
    logging.getLogger(__name__).info("task %d starts", task)
    return task, time.monotonic()


def _task_ended(started: tuple[int, float]) -> None:
    logging.getLogger(__name__).info("task %d took %.1f s", started[0], time.monotonic() - started[1])


def partition_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's sensor id beside the index of the task that mapped it; tasks log their start and their time."""
    return udfs.with_task_index(feed_readings(spark, base_dir), ["id"], setup=_task_started, teardown=_task_ended)


def keyed_process_job(spark: SparkSession, base_dir: str, seconds: float = 10.0, path: str | None = None) -> DataFrame:
    """The no-drop alert as user logic with state, timers and a side output.

    Rows: ``output`` 'alert' (id and the time it was due) or 'cancel' (a fall that came in time, with its temp).
    Another run with the same ``path`` goes on from the saved state.
    """
    root = path or work_path(spark, "tables", "keyed_process", unique=True)
    return run_keyed_process(spark, topic_files(base_dir, "sensor_feed"), root, NoDropAlert(seconds))
