"""Each reading's history: its sensor's totals so far, its window and its session."""

from __future__ import annotations

from keelstream.plans.analytics import per_second, with_sensor_history


def test_history_equals_a_count_by_hand(spark):
    """A busy sensor, split into blocks of time, a quiet one, equal readings and equal maxima."""
    # Readings made up for the test: the busy sensor pauses every 100 s.
    data = [("busy", t + t // 100 * 10, float(t * 7 % 50)) for t in range(-20, 600)] + [("quiet", t, 1.0) for t in (3, 3, 4, 9, 15, 15)]
    readings = spark.createDataFrame(data, "id string, ts long, temp double")
    got = with_sensor_history(readings, per_second(readings)).selectExpr(
        "id", "ts", "temp", "cnt", "max_temp", "max_ts", "unix_seconds(window_start)", "window_cnt", "window_max", "unix_seconds(session_start)", "session_cnt")
    want = []
    for sensor in ("busy", "quiet"):
        own = sorted((ts, temp) for i, ts, temp in data if i == sensor)
        sessions: list[list[int]] = []
        for ts, _ in own:
            if not sessions or ts - sessions[-1][-1] > 5:
                sessions.append([])
            sessions[-1].append(ts)
        for ts, temp in own:
            so_far = [r for r in own if r[0] <= ts]
            top = max(r[1] for r in so_far)
            window = [r[1] for r in own if r[0] // 5 == ts // 5]
            session = next(s for s in sessions if s[0] <= ts <= s[-1])
            want.append((sensor, ts, temp, len(so_far), top, min(r[0] for r in so_far if r[1] == top), ts // 5 * 5, len(window), max(window), session[0], len(session)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
