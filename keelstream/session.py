"""Session helpers: a UTC session with adaptive execution, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "keelstream", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Sink tables, streaming checkpoints and lineage cuts all live below it, so
    that every executor sees them and they survive the loss of any machine.
    When it is unset, a local session uses the SQL warehouse folder. On a
    cluster that is an error if the folder is a local one, since each machine
    would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if not spark.sparkContext.master.startswith("local") and root.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared checkpoint folder; ``unique`` appends a fresh run id."""
    names = [p.strip("/") for p in parts if p]
    if unique:
        names.append(uuid.uuid4().hex)
    return "/".join([checkpoint_root(spark), "keelstream", *names])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written below the shared checkpoint folder and read back."""
    path = work_path(df.sparkSession, "steps", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
