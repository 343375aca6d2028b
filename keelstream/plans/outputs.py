"""Sink jobs: shape the rows, write them idempotently, and return what the sink holds.

Each job writes below the session's shared checkpoint folder (a fresh folder
per call unless ``path`` is given) and reads the result back.  Topics,
document indexes, hashes and database tables are folder-backed here; the
payload shaping is the same one a broker, index or database client receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators import aggregates, lateness, windows
from keelstream.plans.inputs import ARRIVAL_ORDER, feed_readings, file_readings, timed_readings, word_topic_tokens
from keelstream.session import work_path, written
from keelstream.sinks import files, topics
from keelstream.sinks.store import AppendTable, KeyedTable, latest_per_key
from keelstream.sources.tables import read_table, sensor_messages

# Limits of the reading log table: both columns not null, id at most 20 characters.
LOG_ID_MAX_CHARS = 20


def _path(spark: SparkSession, name: str, path: str | None) -> str:
    return path or work_path(spark, "tables", name, unique=True)


def reading_csv_sink_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """(id, temp) of every landed reading written as headerless CSV, read back."""
    out = _path(spark, "reading_csv", path)
    files.write_csv(file_readings(spark, base_dir), out, ["id", "temp"])
    return files.read_csv(spark, out, "id string, temp double")


def reading_json_topic_sink_job(spark: SparkSession, base_dir: str, path: str | None = None,
                                batch_id: int = 0) -> DataFrame:
    """Each reading as an unkeyed JSON message {id, temp}, as the topic holds them."""
    out = _path(spark, "topics", path)
    topics.write_messages(topics.json_messages(feed_readings(spark, base_dir), ["id", "temp"]), "readings_json",
                          batch_id, folder=out)
    return AppendTable(spark, f"{out}/readings_json").read().select("value")


def line_forward_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Every message's raw line forwarded once, unchanged, as the topic holds them."""
    out = _path(spark, "topics", path)
    topics.write_messages(topics.raw_messages(sensor_messages(spark, base_dir)), "lines", batch_id, folder=out)
    return AppendTable(spark, f"{out}/lines").read().select("value")


def checked_log_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that fit the log table, and those rejected with a reason."""
    reason = (F.when(F.col("id").isNull(), F.lit("id is null"))
              .when(F.col("temp").isNull(), F.lit("temp is null"))
              .when(F.char_length("id") > LOG_ID_MAX_CHARS, F.lit("id longer than 20 characters")))
    tagged = df.withColumn("reject", reason)
    return (tagged.where(F.col("reject").isNull()).select("id", "temp"),
            tagged.where(F.col("reject").isNotNull()))


def reading_log_append_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Every landed reading's (id, temp) appended to the log table once per batch id."""
    out = _path(spark, "reading_log", path)
    ok, rejected = checked_log_rows(file_readings(spark, base_dir))
    log = AppendTable(spark, f"{out}/log")
    log.append(ok, batch_id)
    AppendTable(spark, f"{out}/rejected").append(rejected, batch_id)
    return log.read().select("id", "temp")


def sensor_count_upsert_job(spark: SparkSession, base_dir: str, path: str | None = None,
                            batch_id: int = 0) -> DataFrame:
    """Absolute reading counts per sensor upserted into a table keyed by id."""
    table = KeyedTable(spark, _path(spark, "sensor_counts", path), ["id"])
    table.upsert(aggregates.count_per_key(file_readings(spark, base_dir), ["id"], "ct"), batch_id)
    return table.read()


def latest_temp_upsert_job(spark: SparkSession, base_dir: str, path: str | None = None,
                           batch_id: int = 0) -> DataFrame:
    """The latest-temperature table after merging each sensor's last reading in arrival order."""
    table = KeyedTable(spark, _path(spark, "latest_temp", path), ["id"])
    table.seed(read_table(spark, base_dir, "latest_temp").select("id", "temp", "updated_at"))
    latest = latest_per_key(feed_readings(spark, base_dir), ["id"], ARRIVAL_ORDER, ["temp", "arrival"])
    table.upsert(latest.select("id", "temp", F.col("arrival").alias("updated_at")), batch_id)
    return table.read()


def latest_temp_hash_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Hash 'Sensor': field = id, value = the last temp as text, last write winning."""
    table = KeyedTable(spark, _path(spark, "sensor_hash", path), ["hash", "field"])
    latest = latest_per_key(feed_readings(spark, base_dir), ["id"], ARRIVAL_ORDER, ["temp"])
    entries = latest.select(F.lit("Sensor").alias("hash"), F.col("id").alias("field"),
                            F.col("temp").cast("string").alias("value"))
    table.upsert(entries, batch_id)
    return table.read()


def reading_doc_index_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """One string-typed document per sensor, id '<id>es', holding its last reading."""
    table = KeyedTable(spark, _path(spark, "reading_docs", path), ["doc_id"])
    latest = latest_per_key(feed_readings(spark, base_dir), ["id"], ARRIVAL_ORDER, ["ts", "temp"])
    docs = latest.select(F.concat(F.col("id"), F.lit("es")).alias("doc_id"), "id",
                         F.col("ts").cast("string").alias("ts"), F.col("temp").cast("string").alias("temp"))
    table.upsert(docs, batch_id)
    return table.read()


def reading_doc_append_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """One typed document per reading; its id comes from the message identity, so retries rewrite it."""
    docs = feed_readings(spark, base_dir).select(
        F.concat_ws(":", F.col("slot").cast("string"), F.col("msg_offset").cast("string")).alias("doc_id"),
        "id", "temp")
    index = AppendTable(spark, _path(spark, "reading_doc_log", path))
    index.append(docs, batch_id)
    return index.read().select("doc_id", "id", "temp")


def max_doc_upsert_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """One document per (id, ts) with the maximum temp, its id '<id>_<ts>'."""
    table = KeyedTable(spark, _path(spark, "max_docs", path), ["doc_id"])
    groups = aggregates.max_per_key(file_readings(spark, base_dir), ["id", "ts"], "temp", "max_temp")
    docs = groups.select(F.concat_ws("_", F.col("id"), F.col("ts").cast("string")).alias("doc_id"),
                         "id", "ts", "max_temp")
    table.upsert(docs, batch_id)
    return table.read()


def _window_docs(counts: DataFrame, *values: str) -> DataFrame:
    doc_id = F.concat_ws("_", F.col("id"), F.unix_seconds("window_start").cast("string"))
    return counts.select(doc_id.alias("doc_id"), "id", "window_start", "window_end", *values)


def window_count_upsert_job(spark: SparkSession, base_dir: str, path: str | None = None,
                            batch_id: int = 0) -> DataFrame:
    """Each 5 s window's final count (on-time plus allowed) upserted under '<id>_<start>'."""
    counts = lateness.final_window_counts(timed_readings(spark, base_dir), ["id"], 5, None, 2)
    table = KeyedTable(spark, _path(spark, "window_counts", path), ["doc_id"])
    table.upsert(_window_docs(counts, "count"), batch_id)
    return table.read()


def window_counts_repaired_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The table of 5 s window counts with the readings that came too late for it added, ``late`` saying how many.

    The counts are written first, and the late readings to a table of their own; their counts per window are then
    merged into the table. Doing that again changes nothing, as it is the same batch.
    """
    root = _path(spark, "repaired", path)
    timed = written(timed_readings(spark, base_dir), "timed")
    counts, late = KeyedTable(spark, f"{root}/counts", ["doc_id"]), AppendTable(spark, f"{root}/late")
    counts.upsert(_window_docs(lateness.final_window_counts(timed, ["id"], 5, None, 2), "count"), 0)
    late.append(lateness.expired_rows(timed, 5, None, 2).select("id", "ts", "temp"), 0)
    missed = windows.event_window_counts(late.read(), ["id"], 5, wm_col=None)
    counts.upsert(_window_docs(missed.withColumn("late", F.col("count")), "late", "count"), 1, add=("late", "count"))
    table = counts.read("doc_id string, id string, window_start timestamp, window_end timestamp, late bigint, count bigint")
    return table.withColumn("late", F.coalesce("late", F.lit(0)))


def word_count_table_job(spark: SparkSession, base_dir: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Absolute counts of space-separated words upserted into a table keyed by word."""
    table = KeyedTable(spark, _path(spark, "word_counts", path), ["word"])
    table.upsert(aggregates.count_per_key(word_topic_tokens(spark, base_dir), ["word"], "ct"), batch_id)
    return table.read()


WORD_DOC_SQL = "SELECT word, count(*) AS ct FROM csv_tokens GROUP BY word"


def word_count_documents_job(spark: SparkSession, base_dir: str, path: str | None = None,
                             batch_id: int = 0) -> DataFrame:
    """Counts of comma-separated words from SQL over a view, one document per non-empty word."""
    word_topic_tokens(spark, base_dir, topic="words_csv").createOrReplaceTempView("csv_tokens")
    counts = spark.sql(WORD_DOC_SQL).where(F.col("word") != "")
    table = KeyedTable(spark, _path(spark, "word_docs", path), ["doc_id"])
    table.upsert(counts.select(F.col("word").alias("doc_id"), "word", "ct"), batch_id)
    return table.read()
