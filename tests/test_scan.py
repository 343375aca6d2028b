"""The bucketed scan equals a plain per-key window, whatever the bucket width."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelstream.operators import lateness
from keelstream.operators.scan import Running, bucket_seconds, busy_key_bucket, running, shared_buckets
from keelstream.operators.watermark import with_watermark_column
from keelstream.operators.windows import watermarked_sessions

rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(data=rows, width=st.integers(1, 7), fanout=st.sampled_from([1, 2, 3, 1024]))
def test_running_matches_plain_window(spark, data, width, fanout):
    df = spark.createDataFrame([(i, k, float(v)) for i, (k, v) in enumerate(data)], "seq long, k string, v double")
    got = running(df, ["k"], ["seq"], F.floor(F.col("seq") / width), fanout=fanout, aggs=[
        Running("count", F.lit(1), "n"), Running("max", "v", "mx"), Running("min", "v", "mn"),
        Running("sum", "v", "s"), Running("prev", "v", "p"), Running("max", "v", "before", before=True)])

    w = Window.partitionBy("k").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.count(F.lit(1)).over(run).alias("n"), F.max("v").over(run).alias("mx"),
                     F.min("v").over(run).alias("mn"), F.sum("v").over(run).alias("s"),
                     F.lag("v").over(w).alias("p"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    cols = ["seq", "n", "mx", "mn", "s", "p", "before"]
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


@settings(max_examples=8, deadline=None)
@given(ts=st.lists(st.integers(0, 50), min_size=1, max_size=30), width=st.integers(1, 5))
def test_watermark_is_prefix_max(spark, ts, width):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "seq long, ts long")
    got = {r.seq: r.wm for r in with_watermark_column(df, F.floor(F.col("seq") / width), "ts", 2, ["seq"]).collect()}
    keyless = running(df, [], ["seq"], F.floor(F.col("seq") / width), [Running("max", "ts", "m", before=True)],
                      fanout=2)
    assert {r.seq: r.m for r in keyless.collect()} == {i: (max(ts[:i]) if i else None) for i in range(len(ts))}
    want = {i: (max(ts[:i]) - 2 if i else None) for i in range(len(ts))}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(vals=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 3)), min_size=1, max_size=30),
       width=st.integers(1, 6))
def test_peer_frame_matches_range_window(spark, vals, width):
    df = spark.createDataFrame([(i, k, t, float(i)) for i, (k, t) in enumerate(vals)],
                               "seq long, k string, ts long, v double")
    got = running(df, ["k"], ["ts"], F.floor(F.col("ts") / width),
                  [Running("count", F.lit(1), "n"), Running("max", "v", "mx")], peers=True)
    w = Window.partitionBy("k").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.count(F.lit(1)).over(w).alias("n"), F.max("v").over(w).alias("mx"))
    assert sorted((r.seq, r.n, r.mx) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


@settings(max_examples=6, deadline=None)
@given(data=rows, width=st.integers(1, 7), fanout=st.sampled_from([1, 3]))
def test_scans_in_one_place_go_either_way(spark, data, width, fanout):
    """The second scan takes its buckets from the first, latest row first."""
    df = spark.createDataFrame([(i, k, float(v)) for i, (k, v) in enumerate(data)], "seq long, k string, v double")
    bucket = F.floor(F.col("seq") / width)
    first = running(df, ["k"], ["seq"], bucket, [Running("sum", "v", "s")], fanout=fanout, keep_place=True)
    got = running(first, ["k"], [-F.col("seq")], bucket, [Running("max", "s", "later", before=True), Running("prev", "v", "next")],
                  fanout=fanout, falling=True)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.withColumn("s", F.sum("v").over(w)).select(
        "seq", "k", "v", "s", F.max("s").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("later"), F.lead("v").over(w).alias("next"))
    assert sorted(got.select(want.columns).collect(), key=lambda r: r.seq) == sorted(want.collect(), key=lambda r: r.seq)


def replayed_sessions(readings: list[tuple[str, int]], gap: int) -> list[tuple]:
    """Sessions one reading at a time: drop late ones, join open neighbours, else open a new session."""
    sessions: list[dict] = []
    seen = None
    for key, ts in readings:
        wm = None if seen is None else seen - 2
        seen = ts if seen is None else max(seen, ts)
        if wm is not None and ts + gap <= wm:
            continue
        near = [s for s in sessions if s["key"] == key and (wm is None or max(s["ts"]) + gap > wm)
                and any(abs(t - ts) <= gap for t in s["ts"])]
        sessions = [s for s in sessions if s not in near]
        sessions.append({"key": key, "ts": [ts] + [t for s in near for t in s["ts"]]})
    return sorted((s["key"], min(s["ts"]), max(s["ts"]) + gap, len(s["ts"])) for s in sessions)


@settings(max_examples=25, deadline=None)
@given(steps=st.lists(st.tuples(st.sampled_from("ab"), st.integers(-8, 9)), min_size=1, max_size=60), width=st.integers(1, 40))
def test_sessions_equal_a_replay_in_arrival_order(spark, steps, width):
    readings, clock = [], 100
    for key, step in steps:
        readings.append((key, clock + step))
        clock += 1 if step < 3 else 3
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(readings)], "seq long, k string, ts long")
    wm = with_watermark_column(df, F.floor(F.col("seq") / 7), "ts", 2, ["seq"])
    got = watermarked_sessions(wm, ["k"], 5, width).select(
        "k", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "count")
    assert sorted(tuple(r) for r in got.collect()) == replayed_sessions(readings, 5)


def test_one_wrong_clock_does_not_widen_the_buckets(spark):
    df = spark.range(1000).select(F.timestamp_seconds(F.when(F.col("id") == 0, 0).otherwise(1_700_000_000 + F.col("id"))).alias("t"))
    assert 90 < bucket_seconds(df, "t", 100) < 110


def test_only_busy_keys_are_split_into_buckets(spark):
    """With 300 rows to a bucket, a key of 1,000 rows is split; 200 keys of 5 rows each are one bucket each."""
    busy, quiet = [(i, "busy") for i in range(1000)], [(i, f"quiet{i % 200}") for i in range(1000)]
    df = spark.createDataFrame(busy + quiet, "seq long, k string")
    bucket = busy_key_bucket(F.floor(F.col("seq") / 100), "k", df)
    held = {r.k: r.n for r in df.groupBy("k").agg(F.count_distinct(bucket).alias("n")).collect()}
    assert held.pop("busy") == 10
    assert len(held) == 200 and set(held.values()) == {1}
    counted = running(df, ["k"], ["seq"], bucket, [Running("count", F.lit(1), "n")]).collect()
    assert {(r.k, r.seq, r.n) for r in counted} == {("busy", i, i + 1) for i in range(1000)} | {(f"quiet{i % 200}", i, i // 200 + 1) for i in range(1000)}


def test_a_larger_table_is_dealt_to_more_tasks(spark):
    table = spark.range(2_000_000).select(F.timestamp_seconds(F.col("id") / 100).alias("arrival"))
    assert shared_buckets(table)[1] == 8 and shared_buckets(table.limit(1000))[1] is None


def test_many_corrections_are_made_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lateness, "EMISSIONS_PER_BLOCK", 3)
    df = spark.createDataFrame([("a", 1, None)] * 2 + [("a", 1, 5)] * 7 + [("b", 1, 6)] * 4 + [("c", 1, 7)], "k string, ts long, wm long")
    got = sorted((r.k, r.emission, r["count"]) for r in lateness.lateness_emissions(df, ["k"], ["ts"], F.lit(0), 5).collect())
    assert got == [("a", i + 1, i + 2) for i in range(8)] + [("b", i, i) for i in range(1, 5)]
