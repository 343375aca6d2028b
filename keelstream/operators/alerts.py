"""Stateful alerts and timers.

The no-drop alert keeps, per key, the previous value and an optional
deadline.  For each row in order, on a clock that never goes back:

1. a deadline at or before the row's time fires and is cleared;
2. the key's first row, or a rise, arms a deadline ``duration`` later unless
   one is pending;
3. a fall clears the deadline (an equal value changes nothing);
4. the value becomes the previous one.

Deadlines still pending after the last row fire too.  Falls cut a key's rows
into segments that never share a deadline.  A segment's first rise arms its
first deadline, and each deadline is followed by that of the next rise at or
after it.  Most segments end before their first deadline.  In the others, a
jump table gives every rise the one that arms next.  Joined with itself, it
jumps two rises ahead, then four, and so on, so a segment of any length is
followed in few steps, each spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.operators.scan import Running, bucket_seconds, running, time_bucket
from keelstream.session import written

SEGMENT = ["_key", "_seg"]


def _next_rises(rises: DataFrame, wait: int) -> DataFrame:
    """The jump table: for each rise at ``_t``, ``_to`` is its segment's first rise ``wait`` or more microseconds later.

    Seen from the latest time back, that is the last rise before the deadline comes up.
    """
    at = rises.select(*SEGMENT, "_t", F.col("_t").alias("_rise"), F.lit(None).cast("long").alias("_from"))
    due = rises.select(*SEGMENT, (F.col("_t") + wait).alias("_t"), F.lit(None).cast("long").alias("_rise"), F.col("_t").alias("_from"))
    both = at.unionByName(due).withColumn("_at", F.timestamp_micros("_t"))
    order, bucket = [-F.col("_t"), F.col("_from").isNotNull()], time_bucket("_at", bucket_seconds(both, "_at"))
    jumps = running(both, SEGMENT, order, -bucket, [Running("min", "_rise", "_to")])
    return jumps.where("_from is not null and _to is not null").select(*SEGMENT, F.col("_from").alias("_t"), "_to")


def _armed(first: DataFrame, jumps: DataFrame) -> DataFrame:
    """All rises that arm a deadline, from each segment's ``first`` one on."""
    while True:
        further = written(first.join(jumps, [*SEGMENT, "_t"]).select(*SEGMENT, F.col("_to").alias("_t"), "_fall"), "armed")
        if further.isEmpty():
            return first
        first = first.unionByName(further)
        then = jumps.select(*SEGMENT, F.col("_t").alias("_to"), F.col("_to").alias("_after"))
        jumps = written(jumps.join(then, [*SEGMENT, "_to"]).select(*SEGMENT, "_t", F.col("_after").alias("_to")), "jumps")


def no_drop_alerts(df: DataFrame, keys: list[str], order: list[str], bucket: Column, clock: str = "arrival",
                   duration_seconds: float = 10.0, value: str = "temp", out: str = "fire_time",
                   state: DataFrame | None = None) -> DataFrame:
    """Alerts (keys, ``out``) for rises not followed by a fall within ``duration_seconds`` of ``clock``.

    ``state`` continues earlier rows: per key, their ``last`` value and the
    ``deadline`` still pending, if any.
    """
    wait = int(round(duration_seconds * 1_000_000))
    prev = running(df.select(*keys, *order, *([clock] if clock not in order else []), value),
                   keys, order, bucket, [Running("prev", value, "_prev")], keep_place=True)
    if state is not None:
        prev = (prev.join(state.select(*keys, F.col("last").alias("_last")), keys, "left")
                .withColumn("_prev", F.coalesce("_prev", "_last")).drop("_last"))
    v, p = F.col(value), F.col("_prev")
    rises, falls = p.isNull() | (v > p), p.isNotNull() & (v < p)
    seg = running(prev.withColumn("_fall", falls.cast("int")), keys, order, bucket, [Running("sum", "_fall", "_seg", before=True)])
    key, number = F.struct(*keys).alias("_key"), F.coalesce(F.col("_seg"), F.lit(0)).cast("long").alias("_seg")
    moves = seg.where(rises | falls).select(key, number, F.unix_micros(clock).alias("_t"), rises.alias("_rise"))
    if state is not None:
        # A pending deadline is a rise before all new rows.
        moves = moves.unionByName(state.where("deadline is not null").select(
            key, F.lit(0).cast("long").alias("_seg"), (F.unix_micros("deadline") - wait).alias("_t"), F.lit(True).alias("_rise")))
    moves = written(moves, "moves")
    rise = F.when(F.col("_rise"), F.col("_t"))
    segments = moves.groupBy(*SEGMENT).agg(F.min(rise).alias("_t"), F.max(rise).alias("_last"), F.max(F.when(~F.col("_rise"), F.col("_t"))).alias("_fall"))
    segments = written(segments.where("_t is not null"), "segments")
    armed = segments.select(*SEGMENT, "_t", "_fall")
    lasting = segments.where(F.col("_last") >= F.col("_t") + wait)
    if not lasting.isEmpty():
        among = moves.where("_rise").join(lasting.select(*SEGMENT), SEGMENT, "left_semi").select(*SEGMENT, "_t").distinct()
        # The jump table's scan goes over these rises several times.
        chains = _armed(lasting.select(*SEGMENT, "_t", "_fall"), written(_next_rises(written(among, "rises"), wait), "jumps"))
        armed = segments.where(F.col("_last") < F.col("_t") + wait).select(*SEGMENT, "_t", "_fall").unionByName(chains)
    fire = F.col("_t") + wait
    return armed.where(F.col("_fall").isNull() | (fire <= F.col("_fall"))).select(
        *[F.col(f"_key.{k}").alias(k) for k in keys], F.timestamp_micros(fire).alias(out))


def delayed_timers(df: DataFrame, key: str = "line", clock: str = "arrival", delay_seconds: int = 5) -> DataFrame:
    """Every row passed through (kind 'row') plus one timer per distinct (key, time + delay).

    Rows with a null key are skipped; equal keys at the same instant share a timer.
    """
    keyed = df.where(F.col(key).isNotNull())
    rows = keyed.select(F.lit("row").alias("kind"), F.col(key).alias(key), F.col(clock).alias("time"))
    fire = F.col(clock) + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    timers = keyed.select(F.lit("timer").alias("kind"), F.col(key).alias(key), fire.alias("time")).distinct()
    return rows.unionByName(timers)
