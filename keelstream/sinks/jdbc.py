"""Database sinks over JDBC: checked appends and keyed upserts through a staging table.

- ``checked_rows`` rejects rows breaking not-null or length rules before any
  write, so the database never sees them.
- ``append`` writes a batch with Spark's JDBC writer.  To make retries safe,
  give every row its batch id in a column covered by a unique key, or write
  to a staging table and merge.
- ``upsert`` writes the batch to a staging table in parallel from the
  executors, then runs one ``MERGE`` on the driver, keyed by ``keys``; the
  rows themselves never pass through the driver.  The values must be
  absolute (counts, latest readings), so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_rows(df: DataFrame, not_null: list[str], max_chars: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """(rows that fit, rejected rows with a ``reject`` reason)."""
    reason: Column | None = None
    for c in not_null:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"{c} is null")) if reason is None else reason.when(cond, F.lit(f"{c} is null"))
    for c, n in max_chars.items():
        cond = F.char_length(F.col(c)) > n
        msg = F.lit(f"{c} longer than {n} characters")
        reason = F.when(cond, msg) if reason is None else reason.when(cond, msg)
    tagged = df.withColumn("reject", reason if reason is not None else F.lit(None).cast("string"))
    return tagged.where(F.col("reject").isNull()).drop("reject"), tagged.where(F.col("reject").isNotNull())


def append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Insert every row of ``df`` into ``table``."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def merge_statement(table: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """A standard SQL MERGE of ``staging`` into ``table`` on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    values = [c for c in columns if c not in keys]
    update = ", ".join(f"{c} = s.{c}" for c in values)
    insert_cols = ", ".join(columns)
    insert_vals = ", ".join(f"s.{c}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {update}" if values else ""
    return (f"MERGE INTO {table} t USING {staging} s ON ({on}){matched}"
            f" WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})")


def mysql_upsert_statement(table: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """The same for MySQL, which has no MERGE: ``keys`` must be the table's primary or a unique key."""
    names = ", ".join(columns)
    update = ", ".join(f"{c} = s.{c}" for c in [c for c in columns if c not in keys] or keys[:1])
    return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} s ON DUPLICATE KEY UPDATE {update}"


def upsert(df: DataFrame, url: str, table: str, keys: list[str], properties: dict[str, str],
           staging: str | None = None) -> None:
    """Write ``df`` (one row per key) to a staging table, then merge it into ``table``."""
    staging = staging or f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        statement = mysql_upsert_statement if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else merge_statement
        stmt.executeUpdate(statement(table, staging, keys, df.columns))
        stmt.close()
    finally:
        conn.close()
