"""Tables that survive retries: keyed upserts and batch-numbered appends.

Both are folders of Parquet files below a shared path.  A write is tagged
with a batch id, so delivering the same batch twice (``foreachBatch`` is
at-least-once) leaves the table as if it had arrived once.

- ``KeyedTable`` keeps one row per key.  Batch ``b`` writes a new version from
  the latest version before it and the batch, the batch winning per key, and
  only for the parts of the table that have its keys.  Re-running ``b`` rebuilds
  the same version; a batch older than the latest version is already applied
  and is skipped.
- ``AppendTable`` writes batch ``b`` to ``batch=b``, replacing any earlier
  attempt of that batch, so a retried batch is never appended twice.

Folder listings go through Hadoop's FileSystem on the driver; rows never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.session import work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, path: str, prefix: str) -> list[int]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


class KeyedTable:
    """A table with one row per ``keys``, updated by idempotent upserts.

    Rows are filed in ``parts`` by a hash of their key.  A version writes only
    the parts that its batch touches, and a list of which version holds each
    part; the other parts stay the files they were.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], parts: int = 8):
        self.spark, self.path, self.keys, self.parts = spark, path.rstrip("/"), list(keys), parts

    def versions(self) -> list[int]:
        return _committed(self.spark, self.path, "version=")

    def files(self, version: int | None = None) -> dict[int, str]:
        """The folder of each part, in the latest version or another; empty parts have none."""
        version = self.versions()[-1] if version is None else version
        held = self.spark.read.schema("part int, version int").parquet(f"{self.path}/version={version}").collect()
        return {r.part: f"{self.path}/rows/version={r.version}/_part={r.part}" for r in held}

    def read(self, schema: str | None = None, before: int | None = None) -> DataFrame | None:
        """The latest version's rows, or those of the last version before batch ``before``."""
        versions = [v for v in self.versions() if before is None or v <= before]
        folders = [*self.files(versions[-1]).values()] if versions else []
        if not folders:
            return self.spark.createDataFrame([], schema) if schema else None
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*folders)

    def seed(self, df: DataFrame) -> None:
        """Start the table from existing rows, as version 0, unless it has a version."""
        if not self.versions():
            self._commit(0, {}, self._file(df, f"{self.path}/rows/version=0"))

    def _file(self, rows: DataFrame, folder: str) -> list[int]:
        """Write ``rows`` by part; returns the parts that have any.  A large part is written by several tasks."""
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        rows.withColumn("_part", part).hint("rebalance", "_part").write.mode("overwrite").partitionBy("_part").parquet(folder)
        fs, path = _fs(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return [int(n.removeprefix("_part=")) for n in names if n.startswith("_part=")]

    def _commit(self, version: int, held: dict[int, int], written: list[int]) -> None:
        rows = [*(held | dict.fromkeys(written, version)).items()]
        self.spark.createDataFrame(rows, "part int, version int").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/version={version}")

    def upsert(self, batch: DataFrame, batch_id: int, add: tuple[str, ...] = ()) -> bool:
        """Merge ``batch`` (at most one row per key) as version ``batch_id + 1``; False if already applied.

        The batch's values replace the stored ones, except that the columns in ``add`` are added to them.
        The batch may bring new columns; read the table with a schema then, as untouched parts lack them.  A null key is a key like any other.
        """
        target = int(batch_id) + 1
        versions = self.versions()
        if versions and versions[-1] > target:
            return False
        base = [v for v in versions if v < target]
        held = {p: int(f.split("/version=")[-1].split("/")[0]) for p, f in self.files(base[-1]).items()} if base else {}
        folder = f"{self.path}/rows/version={target}"
        if not held:
            self._commit(target, {}, self._file(batch, folder))
            return True
        touched = self._file(batch, f"{self.path}/incoming/version={target}")
        new = [f"{self.path}/incoming/version={target}/_part={p}" for p in touched]
        old = [f"{self.path}/rows/version={held[p]}/_part={p}" for p in touched if p in held]
        if new:
            rows = self.spark.read.parquet(*new).withColumn("_new", F.lit(1))
            if old:
                rows = self.spark.read.parquet(*old).withColumn("_new", F.lit(0)).unionByName(rows, allowMissingColumns=True)
            names = [c for c in rows.columns if c != "_new"]
            latest = F.max_by(F.struct(*names), "_new").alias("_row")
            merged = rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(latest, *[F.sum(c).alias(f"_sum_{c}") for c in add])
            self._file(merged.select(*[F.col(f"_sum_{c}").alias(c) if c in add else F.col(f"_row.{c}") for c in names]), folder)
        self._commit(target, held, touched)
        return True


class AppendTable:
    """A table of appended batches; a batch id is written at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def batches(self) -> list[int]:
        return _committed(self.spark, self.path, "batch=")

    def append(self, batch: DataFrame, batch_id: int, split_by: str | None = None) -> None:
        """Write ``batch`` as batch ``batch_id``; ``split_by`` files its rows under one folder per value."""
        writer = batch.write.mode("overwrite")
        if split_by:
            writer = writer.partitionBy(split_by)
        writer.parquet(f"{self.path}/batch={int(batch_id)}")

    def read_batch(self, batch_id: int, schema: str) -> DataFrame:
        """The rows of one batch."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/batch={int(batch_id)}")

    def read_previous(self, batch_id: int, schema: str) -> DataFrame:
        """The rows of the last committed batch before ``batch_id``; none for the first."""
        earlier = [i for i in self.batches() if i < int(batch_id)]
        return self.read_batch(earlier[-1], schema) if earlier else self.spark.createDataFrame([], schema)

    def read_part(self, part: str, schema: str | None = None) -> DataFrame | None:
        """The rows filed under ``part`` (for example ``kind=readings``) in every committed batch."""
        fs_paths = [f"{self.path}/batch={i}/{part}" for i in self.batches()]
        fs, _ = _fs(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        present = [p for p in fs_paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p))]
        if not present:
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(*present)

    def without_earlier(self, batch: DataFrame, batch_id: int, identity: list[str]) -> DataFrame:
        """The rows of ``batch`` whose ``identity`` no other committed batch holds."""
        others = [f"{self.path}/batch={i}" for i in self.batches() if i != int(batch_id)]
        if not others:
            return batch
        return batch.join(self.spark.read.option("mergeSchema", "true").parquet(*others).select(*identity), identity, "left_anti")

    def read(self, schema: str | None = None) -> DataFrame | None:
        ids = self.batches()
        if not ids:
            return self.spark.createDataFrame([], schema) if schema else None
        folders = [f"{self.path}/batch={i}" for i in ids]
        if not schema:
            return self.spark.read.parquet(*folders)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).drop("batch")


def valid_rows(tagged: DataFrame, raw: str, name: str, once: bool = False) -> DataFrame:
    """The valid rows of a parse that tags its rows with ``error``; the others go to a quarantine table, with their ``raw`` text.

    One pass writes both, so input is read and parsed once.  ``once`` keeps one of equal rows.
    """
    spark, bad = tagged.sparkSession, F.col("error").isNotNull()
    rows = tagged.withColumns({raw: F.when(bad, F.col(raw)), "valid": ~bad})
    folder = work_path(spark, "tables", "parsed", name, unique=True)
    AppendTable(spark, folder).append(rows.distinct() if once else rows, 0, split_by="valid")
    return AppendTable(spark, folder).read_batch(0, ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)).where("valid").drop(raw, "error", "valid")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Per key, ``carry`` of its last row in ``order``: the row a last-write-wins sink keeps.

    One ``max`` over ``(order..., carry...)`` per key, combined map-side.
    """
    last = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c).alias(f"_v{i}") for i, c in enumerate(carry)])).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last._v{i}").alias(c) for i, c in enumerate(carry)])
