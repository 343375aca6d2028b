"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Headerless CSV of ``columns`` (bound by name) into ``path``, replacing earlier files; blanks in values stay."""
    writer = df.select(*columns).write.mode("overwrite").option("header", "false")
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV files back with a fixed schema."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)
