"""Bulk writes to external stores through a caller-supplied client, one client per task.

Key-value hashes and search indexes take the payloads shaped by the sink
jobs (``hash, field, value`` entries; ``doc_id`` documents).  Each task opens
one client, sends its rows in batches of ``batch_size``, and closes the
client even on failure.  Writes keyed by hash field or document id replace
earlier values, so a retried task rewrites the same entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def write_partitions(df: DataFrame, open_client: Callable[[], object],
                     send: Callable[[object, list[dict]], None], close: Callable[[object], None] | None = None,
                     batch_size: int = 500) -> None:
    """Send every row of ``df`` as dicts, ``batch_size`` at a time, from the executors."""

    def run(rows: Iterable) -> None:
        client = open_client()
        try:
            batch = []
            for row in rows:
                batch.append(row.asDict())
                if len(batch) >= batch_size:
                    send(client, batch)
                    batch = []
            if batch:
                send(client, batch)
        finally:
            if close:
                close(client)

    df.foreachPartition(run)
