"""Small hand-made inputs with known results, from the recorded outputs and the derived cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keelstream.functions import udfs
from keelstream.operators import aggregates, alerts, lateness, rolling, routing, windows
from keelstream.operators.watermark import with_watermark_column
from keelstream.sources.readings import parse_json_readings, parse_readings
from keelstream.sources.words import tokens

ORDER = ["seq"]

def bucket():
    """Two rows per bucket, so the scans carry across buckets."""
    return F.floor(F.col("seq") / 2)


SMALL = [  # (seq, id, ts, temp): six readings with recorded results
    (1, "sensor_2", 1234567890, 32.5), (2, "sensor_1", 1234567981, 33.5), (3, "sensor_3", 1234568911, 29.5),
    (4, "sensor_2", 1234855200, 11.5), (5, "sensor_1", 1234788888, 29.5), (6, "sensor_3", 1234898123, 31.5),
]
BASE = 1547718000
SERIES = [(1, 199, 35.8), (6, 201, 15.4), (7, 202, 6.7), (10, 205, 38.1), (1, 200, 36.5), (1, 307, 60.2),
          (1, 308, 61.0), (1, 310, 62.0), (1, 311, 62.0), (1, 312, 62.0), (1, 313, 62.0), (1, 314, 62.0),
          (1, 315, 63.0), (1, 316, 64.0), (1, 317, 65.0), (1, 318, 68.0), (1, 319, 69.0), (1, 321, 72.0),
          (1, 317, 67.0)]
SCHEMA = "seq long, id string, ts long, temp double"


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, SCHEMA)


@pytest.fixture(scope="module")
def series(spark):
    rows = [(i + 1, f"sensor_{n}", BASE + t, v) for i, (n, t, v) in enumerate(SERIES)]
    return spark.createDataFrame(rows, SCHEMA)


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_rolling_max_keeps_first_ts(small):
    out = rolling.rolling_max(small, ["id"], ORDER, bucket())
    assert by_seq(out, "temp", "ts") == [(32.5, 1234567890), (33.5, 1234567981), (29.5, 1234568911),
                                         (32.5, 1234567890), (33.5, 1234567981), (31.5, 1234568911)]


def test_rolling_max_by_takes_whole_row(small):
    out = rolling.rolling_max_by(small, ["id"], ORDER, bucket())
    assert [ts for _, ts in by_seq(out, "temp", "ts")] == [1234567890, 1234567981, 1234568911,
                                                              1234567890, 1234567981, 1234898123]


def test_rolling_reduce_keeps_current_ts(small):
    out = rolling.rolling_reduce(small, ["id"], ORDER, bucket())
    assert by_seq(out, "temp", "ts") == [(32.5, 1234567890), (33.5, 1234567981), (29.5, 1234568911),
                                         (32.5, 1234855200), (33.5, 1234788888), (31.5, 1234898123)]


def test_threshold_split_union_connect(small):
    assert [r.seq for r in routing.above(small).orderBy("seq").collect()] == [1, 2, 6]
    labels = by_seq(routing.label_high_low(small), "label")
    assert [x for (x,) in labels] == ["high", "high", "low", "low", "low", "high"]
    assert routing.union_all(small.where("seq <= 3"), small.where("seq > 3")).count() == 6
    s = small.withColumns({"slot": F.lit(0), "msg_offset": F.col("seq")})
    co = routing.connect_map(routing.above(s), s.where("temp <= 30")).collect()
    assert len(co) == 6 and all((r.ts is None) == (r.stream == "high") for r in co)


def test_group_aggregates_on_series(series):
    s1 = series.where("id = 'sensor_1'")
    mm = aggregates.min_max_per_key(s1, ["id"]).first()
    assert (mm.min_temp, mm.max_temp) == (35.8, 72.0)
    assert aggregates.count_per_key(s1, ["id"]).first()["count"] == 16
    assert udfs.MEAN.apply(s1, ["id"], "temp", "avg").first().avg == pytest.approx(60.71875)
    groups = aggregates.max_per_key(series, ["id", "ts"], "temp", "m")
    assert groups.count() == 18
    assert groups.where(f"ts = {BASE + 317}").first().m == 67.0


def test_top_two(series, spark):
    top = {(r.id, r.rank): r.temp for r in aggregates.top_n_per_key(series, ["id"], "temp", 2, ["seq"]).collect()}
    assert top[("sensor_1", 1)] == 72.0 and top[("sensor_1", 2)] == 69.0
    assert ("sensor_6", 2) not in top and top[("sensor_6", 1)] == 15.4
    ties = spark.createDataFrame([(1, "a", 1, 5.0), (2, "a", 2, 5.0)], SCHEMA)
    assert sorted(r.temp for r in aggregates.top_n_per_key(ties, ["id"], "temp", 2).collect()) == [5.0, 5.0]
    neg = spark.createDataFrame([(1, "a", 1, -3.0), (2, "a", 2, -1.0), (3, "a", 3, -2.0)], SCHEMA)
    got = sorted((r["rank"], r.temp) for r in udfs.top_n_table_aggregate(neg, ["id"], "temp", 2).collect())
    assert got == [(1, -1.0), (2, -2.0)]


def test_event_time_over_with_peers(series):
    s1 = series.where("id = 'sensor_1'")
    out = rolling.running_count_max(s1, ["id"], ["ts"], F.floor(F.col("ts") / 4), "temp", peers=True)
    rows = {r.seq: (r.cnt, r.max_temp) for r in out.collect()}
    assert rows[15] == (13, 67.0) and rows[19] == (13, 67.0)


def _window_starts(df, col="window_start"):
    return {int(r[col].replace(tzinfo=timezone.utc).timestamp()) - BASE: r["count"] for r in df.collect()}


def test_tumbling_and_sliding_counts(series):
    s1 = series.where("id = 'sensor_1'")
    assert _window_starts(windows.event_window_counts(s1, ["id"], 5, wm_col=None)) == {
        195: 1, 200: 1, 305: 2, 310: 5, 315: 6, 320: 1}
    slide = windows.event_window_counts(series, ["id"], 5, 2, wm_col=None).collect()
    assert len(slide) == 19 and sum(r["count"] for r in slide) == 46


def test_slide_reduce_takes_last_arrived_ts(series):
    out = windows.event_window_max_last(series.where("id = 'sensor_1'"), ["id"], ORDER, 5, 2, wm_col=None)
    w = [r for r in out.collect() if int(r.window_start.replace(tzinfo=timezone.utc).timestamp()) - BASE == 316][0]
    assert (w.max_temp, w.ts) == (69.0, BASE + 317)


def test_event_sessions(series, spark):
    s1 = series.where("id = 'sensor_1'")
    out = windows.sessions(s1, ["id"], F.col("ts") * 1_000_000, 5, F.floor(F.col("_t") / 3_000_000), ["seq"])
    got = sorted((int(r.session_start.replace(tzinfo=timezone.utc).timestamp()) - BASE,
                  int(r.session_end.replace(tzinfo=timezone.utc).timestamp()) - BASE, r["count"]) for r in out.collect())
    assert got == [(199, 205, 2), (307, 326, 14)]
    edge = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 5, 1.0), (3, "a", 11, 1.0)], SCHEMA)
    e = windows.sessions(edge, ["id"], F.col("ts") * 1_000_000, 5, F.lit(0), ["seq"]).collect()
    assert sorted((int(r.session_start.timestamp()) if r.session_start.tzinfo else
                   int(r.session_start.replace(tzinfo=timezone.utc).timestamp()), r["count"]) for r in e) == [(0, 2), (11, 1)]


def test_count_windows(series):
    s1 = rolling.occurrence_number(series.where("id = 'sensor_1'"), ["id"], ORDER, bucket(), "n")
    tumble = windows.count_windows(s1, ["id"], 5, aggs=[F.sum("temp").alias("s")]).orderBy("window_no").collect()
    assert [round(r.s, 6) for r in tumble] == [255.5, 311.0, 338.0]
    slide = windows.count_windows(s1, ["id"], 5, 2).orderBy("k").collect()
    assert [r["count"] for r in slide] == [2, 4, 5, 5, 5, 5, 5, 5]


def test_jump_alerts(series, spark):
    out = rolling.jump_alerts(series, ["id"], ORDER, bucket(), 10).collect()
    assert [(r.seq, r.prev_temp, r.temp) for r in out] == [(6, 36.5, 60.2)]
    edge = spark.createDataFrame([(i + 1, "a", i, v) for i, v in enumerate([10.0, 20.0, 30.5, 20.0])], SCHEMA)
    assert sorted(r.seq for r in rolling.jump_alerts(edge, ["id"], ORDER, F.lit(0), 10).collect()) == [3, 4]


def _clocked(series):
    running_max = F.max("ts").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    return series.withColumn("clock", F.timestamp_seconds(running_max))


def test_no_drop_alert_fall_cancels(series):
    out = alerts.no_drop_alerts(_clocked(series), ["id"], ORDER, bucket(), "clock", 10)
    got = sorted((r.id, int(r.fire_time.replace(tzinfo=timezone.utc).timestamp()) - BASE) for r in out.collect())
    assert got == [("sensor_1", 209), ("sensor_1", 317), ("sensor_10", 215), ("sensor_6", 211), ("sensor_7", 212)]


def test_keyed_process_matches_no_drop_alert(series, spark, tmp_path):
    """In two runs: the first stops while deadlines are pending."""
    from keelstream.functions.process import FEED, NoDropAlert, run_keyed_process

    line = F.concat_ws(",", "id", "ts", "temp").alias("line")
    feed = _clocked(series).select(F.lit(0).alias("slot"), F.col("seq").alias("msg_offset"), F.col("clock").alias("arrival"), F.lit(None).cast("string").alias("msg_key"), line)
    for part, rows in enumerate((feed.where("msg_offset <= 12"), feed.where("msg_offset > 12"))):
        rows.select(*[c.split()[0] for c in FEED.split(", ")]).coalesce(1).write.parquet(f"{tmp_path}/inbox/part={part}")
        out = run_keyed_process(spark, f"{tmp_path}/inbox/*", f"{tmp_path}/root", NoDropAlert(10))
    fired = sorted((r.id, r.s - BASE) for r in out.where("output = 'alert'").select("id", F.unix_seconds("time").alias("s")).collect())
    assert fired == [("sensor_1", 209), ("sensor_1", 317), ("sensor_10", 215), ("sensor_6", 211), ("sensor_7", 212)]
    assert [r.temp for r in out.where("output = 'cancel'").collect()] == [67.0]


def test_changelog_counts(series):
    out = rolling.max_changelog(series, ["id"], ORDER, bucket()).collect()
    assert sum(r.is_add for r in out) == 14 and sum(not r.is_add for r in out) == 10


def test_word_fixture(spark):
    lines = spark.createDataFrame([(1, "a b c a"), (2, "d a b"), (3, "c e")], "seq long, line string")
    toks = tokens(lines, sep=" ")
    counts = {r.word: r["count"] for r in aggregates.count_per_key(toks, ["word"]).collect()}
    assert counts == {"a": 3, "b": 2, "c": 2, "d": 1, "e": 1}
    order = ["seq", "pos"]
    run = rolling.occurrence_number(toks, ["word"], order, F.col("seq"), "n").orderBy(*order).collect()
    assert [r.n for r in run] == [1, 1, 1, 2, 1, 3, 2, 2, 1]
    first = aggregates.first_per_key(toks, ["word"], order, ["seq", "pos"]).orderBy("seq", "pos").collect()
    assert [r.word for r in first] == ["a", "b", "c", "d", "e"]
    numbered = rolling.occurrence_number(toks, ["word"], order, F.col("seq"), "n")
    assert windows.count_windows(numbered, ["word"], 5).count() == 0
    slide = {(r.word, r["count"]) for r in windows.count_windows(numbered, ["word"], 5, 2).collect()}
    assert slide == {("a", 2), ("b", 2), ("c", 2)}


def test_late_data_walkthrough(spark):
    rows = spark.createDataFrame([(i + 1, "a", t, 1.0) for i, t in enumerate([1, 7, 2, 9, 3])], SCHEMA)
    wm = with_watermark_column(rows, F.floor(F.col("seq") / 2), "ts", 2, ["seq"])
    assert [r.wm for r in wm.orderBy("seq").collect()] == [None, -1, 5, 5, 7]
    em = lateness.lateness_emissions(wm, ["id"], ["seq"], F.lit(0), 5, None, 2).collect()
    got = sorted((int(r.window_start.replace(tzinfo=timezone.utc).timestamp()), r.emission, r["count"]) for r in em)
    assert got == [(0, 1, 1), (0, 2, 2), (5, 1, 2)]
    assert [r.seq for r in lateness.expired_rows(wm, 5, None, 2).collect()] == [5]


def test_split_on_separator_keeps_inner_empties(spark):
    df = spark.createDataFrame([(1, "a,,b,,"), (2, ",a"), (3, ",,"), (4, ""), (5, None)], "seq long, line string")
    got = {}
    for r in tokens(df, sep=",").collect():
        got.setdefault(r.seq, []).append((r.pos, r.word))
    assert {k: [w for _, w in sorted(v)] for k, v in got.items()} == {1: ["a", "", "b"], 2: ["", "a"], 4: [""]}


def test_bad_lines_fail_or_quarantine(spark):
    # Made-up malformed sensor lines for the parser.
    df = spark.createDataFrame([(0, 1, "s,x,1"), (0, 2, "s,1"), (0, 3, " s 5 30 "), (0, 4, "s,5,30.0,OK")],
                               "slot int, msg_offset long, line string")
    with pytest.raises(Exception, match="bad input"):
        parse_readings(df).readings.collect()
    parsed = parse_readings(df, on_error="quarantine")
    assert sorted((r.id, r.ts, r.temp) for r in parsed.readings.collect()) == [("s", 5, 30.0), ("s", 5, 30.0)]
    assert sorted(r.msg_offset for r in parsed.quarantine.collect()) == [1, 2]


def test_json_numbers_quoted_or_not(spark):
    # Made-up JSON payloads: quoted and plain numbers, upper-case names and a cut-off object.
    df = spark.createDataFrame([
        (0, 1, '{"id":"s","ts":"12","temp":" 1.5 "}'), (0, 2, '{"temp":1.5,"ts":12,"id":"s","fw":"x"}'),
        (0, 3, '{"ID":"s","TS":"12","TEMP":"1.5"}'), (0, 4, '{"id":"s","ts":"12","temp":"1.5"'),
        (0, 5, '{"id":"s","ts":"12","temp":null}'), (0, 6, None)], "slot int, msg_offset long, payload string")
    parsed = parse_json_readings(df)
    assert sorted((r.msg_offset, r.id, r.ts, r.temp) for r in parsed.readings.collect()) == [
        (1, "s", 12, 1.5), (2, "s", 12, 1.5)]
    assert sorted(r.msg_offset for r in parsed.quarantine.collect()) == [3, 4, 5, 6]


def test_delayed_timers_merge(spark):
    t = datetime(2026, 3, 2, 8, 0, 0)
    df = spark.createDataFrame([("x", t), ("x", t), ("y", t), (None, t)], "line string, arrival timestamp")
    out = alerts.delayed_timers(df).collect()
    assert sum(r.kind == "row" for r in out) == 3 and sum(r.kind == "timer" for r in out) == 2


def test_keyed_process_gives_a_busy_sensors_outputs_out_as_it_goes():
    import pandas as pd

    from keelstream.functions.process import AT_ONCE, NoDropAlert

    class Handle:
        """Stands in for the state store: one value and no timers."""

        value = None
        exists = lambda self: self.value is not None
        get = lambda self: self.value
        update = lambda self, value: setattr(self, "value", value)
        getValueState = lambda self, *_: self
        registerTimer = deleteTimer = lambda self, _: None

    n = 3 * AT_ONCE
    # Made-up readings that rise and fall in turn, one a second, latest first.
    rows = pd.DataFrame({"slot": 0, "msg_offset": range(n), "arrival": pd.date_range("2026-03-02", periods=n, freq="s"), "id": "a",
                         "temp": [1.0, 2.0] * (n // 2)})[::-1]
    process = NoDropAlert(10)
    process.init(Handle())
    found = list(process.handleInputRows(("a",), iter([rows[: n // 2], rows[n // 2 :]]), None))
    assert len(found) > 1 and max(map(len, found)) <= AT_ONCE
    assert [o for part in found for o in part["output"]] == ["cancel"] * (n // 2 - 1)
