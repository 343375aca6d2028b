"""Files as lines or as typed CSV tables, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file or folder, as ``line``, with the ``file`` it came from."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files' lines as they land in ``folder``; the checkpoint records the files read."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def csv_table(spark: SparkSession, path: str, schema: str, view: str | None = None, stream: bool = False) -> DataFrame:
    """Headerless CSV with a fixed schema (never inferred); registered as ``view`` when given.

    Malformed values become nulls rather than failing the read; validate with
    ``keelstream.sources.readings`` when bad lines must be set aside instead.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def with_event_time(df: DataFrame, ts_col: str = "ts", delay: str = "1 second", out: str = "rt") -> DataFrame:
    """``out`` = epoch seconds as a UTC timestamp, with a watermark trailing it by ``delay``."""
    return df.withColumn(out, F.timestamp_seconds(F.col(ts_col))).withWatermark(out, delay)
