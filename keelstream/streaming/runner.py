"""Starting and finishing streaming queries over files that have landed."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Session setting naming the number of state partitions of a new stateful query.
STATE_PARTITIONS_CONF = "keelstream.stream.statePartitions"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state in RocksDB: spills to disk and is required by ``transformWithStateInPandas``."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def read_landed(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``; the checkpoint records which were read."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start queries with ``partitions`` shuffle partitions, the number of state stores of a stateful query.

    A stateful query keeps this number for life (it is stored in the
    checkpoint), so it is set when the query starts and the session's
    setting is restored afterwards.  The default is the cluster's cores, or
    ``keelstream.stream.statePartitions`` when set.
    """
    n = partitions or int(spark.conf.get(STATE_PARTITIONS_CONF, str(spark.sparkContext.defaultParallelism)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_available(writer: DataStreamWriter, timeout_seconds: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop; raise if the query failed.

    A backlog may take as long as it needs unless ``timeout_seconds`` is given.

    Stateful queries take the state partitions of ``state_partitions``.
    """
    spark = writer._spark
    with state_partitions(spark):
        query = writer.trigger(availableNow=True).start()
        try:
            finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination() or True
        finally:
            if query.isActive:
                query.stop()
    if not finished:
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_seconds} s")
    if query.exception() is not None:
        raise query.exception()
    return query
