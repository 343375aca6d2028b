r"""Reference SQL (DuckDB dialect) stating what each job returns.

The tables are views under their own names (``sensor_feed``, ``sensor_json``,
``word_feed``, ``reading_files``, ``latest_temp``).  Each statement is the
plain, single-machine meaning of a job: whole windows per key, a recursive
replay for the no-drop alert.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

# Valid readings of the sensor line topic, each message once.
SENSOR_READINGS = r"""
msgs AS (SELECT DISTINCT slot, msg_offset, arrival, line FROM sensor_feed),
stripped AS (SELECT *, regexp_replace(line, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS s FROM msgs),
fields AS (SELECT *, CASE WHEN contains(s, ',') THEN string_split(s, ',') ELSE string_split(s, ' ') END AS p
           FROM stripped),
readings AS (
  SELECT slot, msg_offset, arrival, line, p[1] AS id, TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS DOUBLE) AS temp
  FROM fields
  WHERE line IS NOT NULL AND len(p) >= 3 AND p[1] <> ''
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND isfinite(TRY_CAST(p[3] AS DOUBLE))
)"""

# Readings with the watermark each one saw: the largest earlier ts (arrival order, all ids) minus 2 s.
WATERMARKED = SENSOR_READINGS + r""",
wm2 AS (SELECT *, max(ts) OVER (ORDER BY arrival, slot, msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm FROM readings)"""

# Valid readings of the JSON topic, each message once.
JSON_READINGS = r"""
jmsgs AS (SELECT DISTINCT slot, msg_offset, arrival, payload FROM sensor_json),
jobj AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS v
         FROM jmsgs),
jtyped AS (
  SELECT slot, msg_offset, arrival,
         json_type(v, '$.id') AS id_t, v->>'$.id' AS id_s,
         json_type(v, '$.ts') AS ts_t, trim(v->>'$.ts') AS ts_s,
         json_type(v, '$.temp') AS temp_t, trim(v->>'$.temp') AS temp_s
  FROM jobj),
jvals AS (
  SELECT slot, msg_offset, arrival, CASE WHEN id_t = 'VARCHAR' AND id_s <> '' THEN id_s END AS id,
         CASE WHEN ts_t = 'VARCHAR' AND regexp_full_match(ts_s, '[+-]?[0-9]+') THEN TRY_CAST(ts_s AS BIGINT)
              WHEN ts_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_s AS BIGINT)
              WHEN ts_t = 'DOUBLE' AND TRY_CAST(ts_s AS DOUBLE) = floor(TRY_CAST(ts_s AS DOUBLE))
                   THEN TRY_CAST(TRY_CAST(ts_s AS DOUBLE) AS BIGINT) END AS ts,
         CASE WHEN temp_t = 'VARCHAR' AND regexp_full_match(temp_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                   THEN TRY_CAST(temp_s AS DOUBLE)
              WHEN temp_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(temp_s AS DOUBLE) END AS temp
  FROM jtyped),
json_readings AS (SELECT * FROM jvals WHERE id IS NOT NULL AND ts IS NOT NULL AND isfinite(temp))"""

# Valid lines of the landed reading files.
FILE_READINGS = r"""
flines AS (SELECT file, line_no,
                  regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS s
           FROM reading_files),
fparts AS (SELECT file, line_no, string_split(s, ',') AS p FROM flines WHERE s <> ''),
file_readings AS (
  SELECT file, line_no, p[1] AS id, TRY_CAST(p[2] AS BIGINT) AS ts, TRY_CAST(p[3] AS DOUBLE) AS temp
  FROM fparts
  WHERE len(p) >= 3 AND p[1] <> ''
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND isfinite(TRY_CAST(p[3] AS DOUBLE))
)"""


def _tokens(topic: str, sep: str) -> str:
    return rf"""
wmsgs AS (SELECT DISTINCT topic, slot, msg_offset, arrival, line FROM word_feed WHERE topic = '{topic}'),
wsplit AS (SELECT *, regexp_replace(line, '[{sep}]+$', '') AS st FROM wmsgs WHERE line IS NOT NULL),
warr AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN st = '' THEN []::VARCHAR[] ELSE string_split(st, '{sep}') END AS parts
         FROM wsplit),
tokens AS (SELECT topic, slot, msg_offset, arrival, CAST(unnest(range(len(parts))) AS INTEGER) AS pos,
                  unnest(parts) AS word FROM warr)"""


# Tokens of the space-separated topic, in token order (arrival, slot, msg_offset, pos).
WORD_TOKENS = _tokens("words", " ")
CSV_TOKENS = _tokens("words_csv", ",")

ARRIVAL = "arrival, slot, msg_offset"
W_ID = f"PARTITION BY id ORDER BY {ARRIVAL}"
RUN = f"({W_ID} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
W_TOK = "PARTITION BY word ORDER BY arrival, slot, msg_offset, pos"

SQL = {
    "parse_readings": f"WITH {SENSOR_READINGS} SELECT slot, msg_offset, arrival, id, ts, temp FROM readings",
    "processing_time_column": f"WITH {SENSOR_READINGS} SELECT slot, msg_offset, id, ts, temp, arrival AS pt FROM readings",
    "filter_threshold": f"WITH {SENSOR_READINGS} SELECT slot, msg_offset, id, ts, temp FROM readings WHERE temp > 30",
    "reading_router": f"""WITH {SENSOR_READINGS} SELECT slot, msg_offset, id, ts, temp,
        CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS route FROM readings""",
    "select_where": f"WITH {SENSOR_READINGS} SELECT slot, msg_offset, id, temp FROM readings WHERE id = 'sensor_1'",
    "side_output": f"""WITH {SENSOR_READINGS} SELECT slot, msg_offset,
        CASE WHEN temp > 30 THEN 'main' ELSE 'side' END AS branch,
        CASE WHEN temp > 30 THEN line END AS line, CASE WHEN temp <= 30 THEN id END AS id,
        CASE WHEN temp <= 30 THEN temp END AS temp FROM readings""",
    "connect_co_map": f"""WITH {SENSOR_READINGS} SELECT slot, msg_offset, id, CASE WHEN temp > 30 THEN NULL ELSE ts END AS ts,
        temp, CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS stream FROM readings""",
    "lateral_split": f"""WITH {SENSOR_READINGS},
        parts AS (SELECT slot, msg_offset, id, CASE WHEN id = '' THEN [''] WHEN regexp_replace(id, '_+$', '') = ''
                  THEN []::VARCHAR[] ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS ps FROM readings)
        SELECT slot, msg_offset, id, CAST(unnest(range(len(ps))) AS INTEGER) AS pos, unnest(ps) AS word,
               CAST(length(unnest(ps)) AS INTEGER) AS len FROM parts""",
    "rolling_max": f"""WITH {SENSOR_READINGS} SELECT slot, msg_offset, id,
        first_value(ts) OVER ({W_ID}) AS ts, max(temp) OVER {RUN} AS temp FROM readings""",
    "rolling_max_by": f"""WITH {SENSOR_READINGS}, b AS (SELECT slot, msg_offset, id,
        max({{'v': temp, 'a': -epoch_us(arrival), 's': -slot, 'o': -msg_offset, 'ts': ts}}) OVER {RUN} AS best
        FROM readings) SELECT slot, msg_offset, id, best.ts AS ts, best.v AS temp FROM b""",
    "rolling_reduce": f"""WITH {SENSOR_READINGS} SELECT slot, msg_offset, id, ts, max(temp) OVER {RUN} AS temp FROM readings""",
    "over_arrival": f"""WITH {SENSOR_READINGS} SELECT slot, msg_offset, id, count(*) OVER {RUN} AS cnt,
        max(temp) OVER {RUN} AS max_temp FROM readings""",
    "over_event_time": f"""WITH {WATERMARKED}, kept AS (SELECT * FROM wm2 WHERE wm IS NULL OR ts > wm)
        SELECT slot, msg_offset, id, ts,
        count(*) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt,
        max(temp) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
        FROM kept""",
    "group_min_max": f"WITH {SENSOR_READINGS} SELECT id, min(temp) AS min_temp, max(temp) AS max_temp FROM readings GROUP BY id",
    "group_multi_key": f"WITH {SENSOR_READINGS} SELECT id, ts, max(temp) AS max_temp FROM readings GROUP BY id, ts",
    "top_n_per_key": f"""WITH {SENSOR_READINGS}, r AS (SELECT id, temp,
        row_number() OVER (PARTITION BY id ORDER BY temp DESC, {ARRIVAL}) AS rank FROM readings)
        SELECT id, temp, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 2""",
    "jump_alert": f"""WITH {SENSOR_READINGS}, p AS (SELECT slot, msg_offset, id, lag(temp) OVER ({W_ID}) AS prev_temp, temp
        FROM readings) SELECT * FROM p WHERE prev_temp IS NOT NULL AND abs(temp - prev_temp) > 10""",
    "no_drop_alert": f"""WITH RECURSIVE {SENSOR_READINGS},
        r AS (SELECT id, arrival, temp, row_number() OVER ({W_ID}) AS rn FROM readings),
        rec(id, rn, prev, deadline, fired) AS (
          SELECT id, rn, temp, arrival + INTERVAL 10 SECOND, NULL::TIMESTAMPTZ FROM r WHERE rn = 1
          UNION ALL
          SELECT r.id, r.rn, r.temp,
                 CASE WHEN r.temp < rec.prev THEN NULL
                      WHEN r.temp > rec.prev AND (rec.deadline IS NULL OR rec.deadline <= r.arrival)
                           THEN r.arrival + INTERVAL 10 SECOND
                      WHEN rec.deadline IS NOT NULL AND rec.deadline <= r.arrival THEN NULL
                      ELSE rec.deadline END,
                 CASE WHEN rec.deadline IS NOT NULL AND rec.deadline <= r.arrival THEN rec.deadline END
          FROM rec JOIN r ON r.id = rec.id AND r.rn = rec.rn + 1),
        last_rn AS (SELECT id, max(rn) AS rn FROM r GROUP BY id)
        SELECT id, fired AS fire_time FROM rec WHERE fired IS NOT NULL
        UNION ALL
        SELECT rec.id, rec.deadline FROM rec JOIN last_rn USING (id, rn) WHERE rec.deadline IS NOT NULL""",
    "retract_changelog": f"""WITH {SENSOR_READINGS}, m AS (SELECT slot, msg_offset, id, max(temp) OVER {RUN} AS now,
        max(temp) OVER ({W_ID} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was FROM readings)
        SELECT slot, msg_offset, id, true AS is_add, now AS max_temp FROM m WHERE was IS NULL OR now > was
        UNION ALL
        SELECT slot, msg_offset, id, false AS is_add, was AS max_temp FROM m WHERE was IS NOT NULL AND now > was""",
    "watermark_bounded": f"""WITH {WATERMARKED} SELECT slot, msg_offset, id, to_timestamp(ts) AS rt, to_timestamp(wm) AS wm
        FROM wm2""",
    "watermark_ascending": f"""WITH {SENSOR_READINGS}, w0 AS (SELECT *, max(ts) OVER (ORDER BY {ARRIVAL}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM readings),
        c AS (SELECT id, floor(ts / 5) * 5 AS st FROM w0 WHERE wm IS NULL OR wm < floor(ts / 5) * 5 + 5)
        SELECT id, to_timestamp(st) AS window_start, to_timestamp(st + 5) AS window_end, count(*) AS count
        FROM c GROUP BY id, st""",
    "tumble_event": f"""WITH {WATERMARKED},
        c AS (SELECT id, floor(ts / 5) * 5 AS st FROM wm2 WHERE wm IS NULL OR wm < floor(ts / 5) * 5 + 5)
        SELECT id, to_timestamp(st) AS window_start, to_timestamp(st + 5) AS window_end, count(*) AS count
        FROM c GROUP BY id, st""",
    "slide_event": f"""WITH {WATERMARKED},
        x AS (SELECT *, floor(ts / 2) * 2 - 2 * unnest(range(3)) AS st FROM wm2),
        c AS (SELECT id, st FROM x WHERE st > ts - 5 AND (wm IS NULL OR wm < st + 5))
        SELECT id, to_timestamp(st) AS window_start, to_timestamp(st + 5) AS window_end, count(*) AS count
        FROM c GROUP BY id, st""",
    "slide_reduce": f"""WITH {WATERMARKED},
        x AS (SELECT *, floor(ts / 2) * 2 - 2 * unnest(range(3)) AS st FROM wm2),
        c AS (SELECT * FROM x WHERE st > ts - 5 AND (wm IS NULL OR wm < st + 5))
        SELECT id, to_timestamp(st) AS window_start, to_timestamp(st + 5) AS window_end, max(temp) AS max_temp,
               arg_max(ts, {{'a': arrival, 's': slot, 'o': msg_offset}}) AS ts
        FROM c GROUP BY id, st""",
    "session_event": f"""WITH {SENSOR_READINGS},
        g AS (SELECT id, ts, slot, msg_offset,
                     CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts, slot, msg_offset) IS NULL
                          OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, slot, msg_offset) > 5 THEN 1 ELSE 0 END AS new
              FROM readings),
        s AS (SELECT id, ts, sum(new) OVER (PARTITION BY id ORDER BY ts, slot, msg_offset ROWS UNBOUNDED PRECEDING) AS sid
              FROM g)
        SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 5) AS session_end, count(*) AS count
        FROM s GROUP BY id, sid""",
    "late_side_output": f"""WITH {WATERMARKED} SELECT slot, msg_offset, id, ts, temp FROM wm2
        WHERE wm >= floor(ts / 5) * 5 + 5 + 2""",
    "window_count_upsert": f"""WITH {WATERMARKED},
        c AS (SELECT id, floor(ts / 5) * 5 AS st FROM wm2 WHERE wm IS NULL OR wm < floor(ts / 5) * 5 + 5 + 2)
        SELECT id || '_' || CAST(CAST(st AS BIGINT) AS VARCHAR) AS doc_id, id, to_timestamp(st) AS window_start,
               to_timestamp(st + 5) AS window_end, count(*) AS count FROM c GROUP BY id, st""",
    "union_readings": f"""WITH {SENSOR_READINGS}, {JSON_READINGS}, {FILE_READINGS}
        SELECT id, ts, temp, 'feed' AS source FROM readings UNION ALL
        SELECT id, ts, temp, 'json' FROM json_readings UNION ALL SELECT id, ts, temp, 'file' FROM file_readings""",
    "readings_landing": f"""WITH {SENSOR_READINGS}, {JSON_READINGS}, {FILE_READINGS}
        SELECT 'feed' AS source, slot || ':' || msg_offset AS src_ref, id, ts, temp FROM readings UNION ALL
        SELECT 'json', slot || ':' || msg_offset, id, ts, temp FROM json_readings UNION ALL
        SELECT 'file', file || ':' || line_no, id, ts, temp FROM file_readings""",
    "parse_json_readings": f"WITH {JSON_READINGS} SELECT slot, msg_offset, arrival, id, ts, temp FROM json_readings",
    "json_topic_max": f"WITH {JSON_READINGS} SELECT id, max(temp) AS max_temp FROM json_readings GROUP BY id",
    "group_count": f"WITH {JSON_READINGS} SELECT id, count(*) AS count FROM json_readings GROUP BY id",
    "read_reading_files": f"WITH {FILE_READINGS} SELECT file, line_no, id, ts, temp FROM file_readings",
    "computed_event_time": f"WITH {FILE_READINGS} SELECT file, line_no, id, ts, temp, to_timestamp(ts) AS rt FROM file_readings",
    "csv_max_per_sensor": f"WITH {FILE_READINGS} SELECT id, max(temp) AS max_temp FROM file_readings GROUP BY id",
    "split_select": f"""WITH {FILE_READINGS} SELECT file, line_no, id, ts, temp,
        CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS label FROM file_readings""",
    "reading_csv_sink": f"WITH {FILE_READINGS} SELECT id, temp FROM file_readings",
    "reading_log_append": f"WITH {FILE_READINGS} SELECT id, temp FROM file_readings WHERE length(id) <= 20",
    "sensor_count_upsert": f"WITH {FILE_READINGS} SELECT id, count(*) AS ct FROM file_readings GROUP BY id",
    "max_doc_upsert": f"""WITH {FILE_READINGS} SELECT id || '_' || CAST(ts AS VARCHAR) AS doc_id, id, ts, max(temp) AS max_temp
        FROM file_readings GROUP BY id, ts""",
    "latest_temp_upsert": f"""WITH {SENSOR_READINGS},
        latest AS (SELECT id, arg_max(temp, {{'a': arrival, 's': slot, 'o': msg_offset}}) AS temp, max(arrival) AS updated_at
                   FROM readings GROUP BY id)
        SELECT id, temp, updated_at FROM latest
        UNION ALL SELECT id, temp, updated_at FROM latest_temp WHERE id NOT IN (SELECT id FROM latest)""",
    "latest_temp_hash": f"""WITH {SENSOR_READINGS} SELECT 'Sensor' AS hash, id AS field,
        CAST(arg_max(temp, {{'a': arrival, 's': slot, 'o': msg_offset}}) AS VARCHAR) AS value FROM readings GROUP BY id""",
    "reading_doc_index": f"""WITH {SENSOR_READINGS}, l AS (SELECT id,
        arg_max({{'ts': ts, 'temp': temp}}, {{'a': arrival, 's': slot, 'o': msg_offset}}) AS r FROM readings GROUP BY id)
        SELECT id || 'es' AS doc_id, id, CAST(r.ts AS VARCHAR) AS ts, CAST(r.temp AS VARCHAR) AS temp FROM l""",
    "reading_doc_append": f"""WITH {SENSOR_READINGS} SELECT slot || ':' || msg_offset AS doc_id, id, temp FROM readings""",
    "sensor_monitor": f"WITH {SENSOR_READINGS} SELECT id, count(*) AS count FROM readings GROUP BY id",
    "topic_lines": "SELECT DISTINCT slot, msg_offset, arrival, line AS value FROM sensor_feed",
    "line_forward": "SELECT line AS value FROM (SELECT DISTINCT slot, msg_offset, line FROM sensor_feed)",
    "udf_scalar": f"WITH {SENSOR_READINGS} SELECT slot, msg_offset, id, CAST(length(id) AS INTEGER) AS id_len FROM readings",
    "udaf_avg": f"WITH {SENSOR_READINGS} SELECT id, sum(temp) / count(temp) AS avg_temp FROM readings GROUP BY id",
    "line_lengths": """SELECT topic, slot, msg_offset, CAST(length(line) AS INTEGER) AS length
        FROM (SELECT DISTINCT topic, slot, msg_offset, line FROM word_feed)""",
    "flat_map_tokens": f"""WITH {WORD_TOKENS.replace('tokens AS', 'tok_sp AS').replace('wmsgs', 'wm_sp').replace('wsplit', 'ws_sp').replace('warr', 'wa_sp')},
        {CSV_TOKENS}
        SELECT topic, slot, msg_offset, pos, word FROM tok_sp UNION ALL SELECT topic, slot, msg_offset, pos, word FROM tokens""",
    "filter_contains": """SELECT DISTINCT topic, slot, msg_offset, line FROM word_feed WHERE contains(line, 'hello')""",
    "batch_word_count": f"WITH {WORD_TOKENS} SELECT word, count(*) AS count FROM tokens GROUP BY word",
    "word_count_table": f"WITH {WORD_TOKENS} SELECT word, count(*) AS ct FROM tokens GROUP BY word",
    "word_count_documents": f"""WITH {CSV_TOKENS} SELECT word AS doc_id, word, count(*) AS ct FROM tokens
        WHERE word <> '' GROUP BY word""",
    "running_word_count": f"""WITH {WORD_TOKENS} SELECT slot, msg_offset, pos, word,
        row_number() OVER ({W_TOK}) AS count FROM tokens""",
    "keyed_counter": f"""WITH {WORD_TOKENS} SELECT slot, msg_offset, pos, word, row_number() OVER ({W_TOK}) AS n FROM tokens""",
    "first_seen": f"""WITH {WORD_TOKENS}, f AS (SELECT word, arg_min({{'slot': slot, 'msg_offset': msg_offset, 'pos': pos}},
        {{'a': arrival, 's': slot, 'o': msg_offset, 'p': pos}}) AS r FROM tokens GROUP BY word)
        SELECT word, r.slot AS slot, r.msg_offset AS msg_offset, r.pos AS pos FROM f""",
    "delayed_timer": """WITH m AS (SELECT DISTINCT topic, slot, msg_offset, arrival, line FROM word_feed
        WHERE topic = 'words' AND line IS NOT NULL)
        SELECT 'row' AS kind, line, arrival AS time FROM m UNION ALL
        SELECT DISTINCT 'timer' AS kind, line, arrival + INTERVAL 5 SECOND AS time FROM m""",
    "tumble_arrival": f"""WITH {WORD_TOKENS}, x AS (SELECT word, floor(epoch_us(arrival) / 5000000) * 5000000 AS st FROM tokens)
        SELECT word, to_timestamp(st / 1000000) AS window_start, to_timestamp((st + 5000000) / 1000000) AS window_end,
        count(*) AS count FROM x GROUP BY word, st""",
    "slide_arrival": f"""WITH {WORD_TOKENS}, x AS (SELECT word, epoch_us(arrival) AS t,
        floor(epoch_us(arrival) / 2000000) * 2000000 - 2000000 * unnest(range(3)) AS st FROM tokens)
        SELECT word, to_timestamp(st / 1000000) AS window_start, to_timestamp((st + 5000000) / 1000000) AS window_end,
        count(*) AS count FROM x WHERE st > t - 5000000 GROUP BY word, st""",
    "session_arrival": f"""WITH {WORD_TOKENS},
        g AS (SELECT word, arrival, slot, msg_offset, pos, CASE WHEN lag(arrival) OVER ({W_TOK}) IS NULL
              OR arrival - lag(arrival) OVER ({W_TOK}) > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS new FROM tokens),
        s AS (SELECT word, arrival, sum(new) OVER ({W_TOK} ROWS UNBOUNDED PRECEDING) AS sid FROM g)
        SELECT word, min(arrival) AS session_start, max(arrival) + INTERVAL 5 SECOND AS session_end, count(*) AS count
        FROM s GROUP BY word, sid""",
    "count_tumble": f"""WITH {WORD_TOKENS}, n AS (SELECT word, row_number() OVER ({W_TOK}) AS n FROM tokens),
        g AS (SELECT word, (n - 1) // 5 + 1 AS window_no, count(*) AS count FROM n GROUP BY ALL)
        SELECT word, window_no, count FROM g WHERE count = 5""",
    "count_slide": f"""WITH {WORD_TOKENS}, n AS (SELECT word, row_number() OVER ({W_TOK}) AS k FROM tokens)
        SELECT word, k, least(k, 5) AS count FROM n WHERE k % 2 = 0""",
}


def _lateness(size: int, slide: int) -> str:
    n = -(-size // slide)
    return f"""WITH {WATERMARKED},
        x AS (SELECT *, floor(ts / {slide}) * {slide} - {slide} * unnest(range({n})) AS st FROM wm2),
        c AS (SELECT *, CASE WHEN wm IS NULL OR wm < st + {size} THEN 'on_time'
                             WHEN wm < st + {size} + 2 THEN 'allowed' ELSE 'expired' END AS status
              FROM x WHERE st > ts - {size}),
        ont AS (SELECT id, st, count(*) AS c0 FROM c WHERE status = 'on_time' GROUP BY id, st),
        al AS (SELECT id, st, row_number() OVER (PARTITION BY id, st ORDER BY {ARRIVAL}) AS k
               FROM c WHERE status = 'allowed')
        SELECT id, to_timestamp(st) AS window_start, to_timestamp(st + {size}) AS window_end, 1 AS emission,
               c0 AS count FROM ont
        UNION ALL
        SELECT al.id, to_timestamp(al.st), to_timestamp(al.st + {size}),
               CAST(al.k + CASE WHEN ont.c0 IS NULL THEN 0 ELSE 1 END AS INTEGER), al.k + coalesce(ont.c0, 0)
        FROM al LEFT JOIN ont USING (id, st)"""


SQL["lateness_tumble"] = _lateness(5, 5)
SQL["lateness_slide"] = _lateness(30, 5)
SQL["udtf_split"] = SQL["lateral_split"]
SQL["udtaf_top2"] = SQL["top_n_per_key"]
SQL["resumable_word_count"] = SQL["running_word_count"]

SQL["lateness_report"] = f"""WITH {WATERMARKED}, e AS (SELECT id, wm, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS w_end FROM wm2)
    SELECT id, count(*) FILTER (wm IS NULL OR wm < w_end) AS on_time, count(*) FILTER (wm >= w_end AND wm < w_end + 2) AS allowed,
           count(*) FILTER (wm >= w_end + 2) AS expired, greatest(0, coalesce(max(wm + 3 - w_end), 0)) AS delay_needed
    FROM e GROUP BY id"""
SQL["stats_changelog"] = f"""WITH {SENSOR_READINGS}, s AS (SELECT slot, msg_offset, arrival, id, count(*) OVER {RUN} AS cnt,
        min(temp) OVER {RUN} AS min_temp, max(temp) OVER {RUN} AS max_temp FROM readings)
    SELECT slot, msg_offset, id, true AS is_add, cnt, min_temp, max_temp FROM s UNION ALL
    SELECT * FROM (SELECT slot, msg_offset, id, false, lag(cnt) OVER w AS was, lag(min_temp) OVER w, lag(max_temp) OVER w
                   FROM s WINDOW w AS ({W_ID})) WHERE was IS NOT NULL"""
SQL["window_totals_sql"] = f"""WITH {WATERMARKED}, c AS (SELECT id, floor(ts / 5) * 5 AS st, temp FROM wm2
        WHERE wm IS NULL OR wm < floor(ts / 5) * 5 + 5),
    g AS (SELECT id, st, count(*) AS n FROM c GROUP BY id, st)
    SELECT id, to_timestamp(st) AS window_start, to_timestamp(st + 5) AS window_end, n,
           (SELECT count(*) FROM c WHERE c.id = g.id AND c.st <= g.st), (SELECT max(temp) FROM c WHERE c.id = g.id AND c.st <= g.st)
    FROM g"""
SQL["readings_analytics_landed"] = f"""WITH landed AS ({SQL["readings_landing"]}),
    n AS (SELECT *, floor(ts / 5) * 5 AS win, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 5 THEN 0 ELSE 1 END AS new
          FROM landed),
    s AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY ts) AS session FROM n)
    SELECT source, src_ref, id, ts, temp, count(*) OVER t AS cnt, max(temp) OVER t AS max_temp,
           -(max({{'v': temp, 't': -ts}}) OVER t).t AS max_ts,
           to_timestamp(win) AS window_start, count(*) OVER w AS window_cnt, max(temp) OVER w AS window_max,
           to_timestamp(min(ts) OVER g) AS session_start, count(*) OVER g AS session_cnt
    FROM s WINDOW t AS (PARTITION BY id ORDER BY ts), w AS (PARTITION BY id, win), g AS (PARTITION BY id, session)"""

SQL["live_readings"] = f"""WITH {SENSOR_READINGS}, b AS (SELECT *, first_value(ts) OVER w AS first_ts, lag(temp) OVER w AS prev_temp,
        max({{'v': temp, 'a': -epoch_us(arrival), 's': -slot, 'o': -msg_offset, 'ts': ts}}) OVER w AS best
        FROM readings WINDOW w AS ({W_ID}))
    SELECT slot, msg_offset, id, ts, temp, CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS route, first_ts, best.v AS max_temp,
           best.ts AS max_ts, prev_temp, coalesce(abs(temp - prev_temp) > 10, false) AS jump FROM b"""
SQL["reading_count_windows"] = f"""WITH {SENSOR_READINGS}, n AS (SELECT id, row_number() OVER ({W_ID}) AS n, count(*) OVER w AS count,
        min(temp) OVER w AS min_temp, max(temp) OVER w AS max_temp, round(avg(temp) OVER w, 4) AS avg_temp
        FROM readings WINDOW w AS ({W_ID} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
    SELECT 'tumble' AS kind, * FROM n WHERE n % 5 = 0 UNION ALL SELECT 'slide', * FROM n WHERE n % 2 = 0"""
SQL["no_drop_alert_stream"] = f"""WITH RECURSIVE {SENSOR_READINGS}
    SELECT * FROM ({SQL["no_drop_alert"]}) WHERE fire_time <= (SELECT max(arrival) FROM readings)"""
SQL["id_part_temps_sql"] = f"""WITH {SENSOR_READINGS}, parts AS (SELECT * FROM ({SQL["lateral_split"]}))
    SELECT word, CAST(length(word) AS INTEGER) AS len, count(*) AS readings, avg(temp) AS avg_temp
    FROM parts JOIN readings USING (slot, msg_offset) GROUP BY word"""
SQL["window_counts_repaired"] = f"""WITH {WATERMARKED}, c AS (SELECT id, floor(ts / 5) * 5 AS st, wm FROM wm2)
    SELECT id || '_' || CAST(CAST(st AS BIGINT) AS VARCHAR) AS doc_id, id, to_timestamp(st) AS window_start, to_timestamp(st + 5) AS window_end,
           count(*) FILTER (wm >= st + 7) AS late, count(*) AS count FROM c GROUP BY id, st"""
COUNTED = {name: f"SELECT id, count(*) AS n FROM ({SQL[query]}) GROUP BY id" for name, query in {
    "jumps": "jump_alert", "no_drops": "no_drop_alert", "sessions": "session_event", "expired": "late_side_output"}.items()}
SQL["sensor_report"] = f"""WITH RECURSIVE {SENSOR_READINGS},
    r AS (SELECT id, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp, count(*) FILTER (temp > 30) AS high,
                 arg_max({{'t': temp, 'a': arrival}}, {{'a': arrival, 's': slot, 'o': msg_offset}}) AS last FROM readings GROUP BY id)
    SELECT id, readings, min_temp, max_temp, avg_temp, high, last.t AS last_temp, last.a AS last_seen,
           {", ".join(f"coalesce({name}.n, 0) AS {name}" for name in COUNTED)}
    FROM r {" ".join(f"LEFT JOIN ({query}) {name} USING (id)" for name, query in COUNTED.items())}"""
SQL["top_temps_live"] = f"""WITH {SENSOR_READINGS},
    ranked AS (SELECT slot, msg_offset, arrival, id, list_reverse_sort(list(temp) OVER {RUN}) AS tops FROM readings),
    both_ranks AS (SELECT *, unnest([1, 2]) AS rank FROM ranked),
    steps AS (SELECT slot, msg_offset, id, rank, tops[rank] AS now,
              lag(tops[rank]) OVER (PARTITION BY id, rank ORDER BY {ARRIVAL}) AS was FROM both_ranks)
    SELECT slot, msg_offset, id, rank, true AS is_add, now AS temp FROM steps WHERE now IS DISTINCT FROM was
    UNION ALL
    SELECT slot, msg_offset, id, rank, false, was FROM steps WHERE was IS NOT NULL AND now IS DISTINCT FROM was"""
SQL["word_windows_live"] = f"""WITH clock AS (SELECT max(arrival) AS now FROM word_feed WHERE topic = 'words')
    SELECT 'tumble' AS kind, word, window_start, window_end, count FROM ({SQL["tumble_arrival"]}), clock WHERE window_end <= now
    UNION ALL
    SELECT 'slide', word, window_start, window_end, count FROM ({SQL["slide_arrival"]}), clock WHERE window_end <= now
    UNION ALL
    SELECT 'session', word, session_start, session_end, count FROM ({SQL["session_arrival"]}), clock WHERE session_end < now"""
SQL["lateness_tumble_stream"] = f"""WITH {SENSOR_READINGS}
    SELECT 'window' AS kind, id, window_start, window_end, emission, count, NULL AS slot, NULL AS msg_offset, NULL AS ts, NULL AS temp
    FROM ({SQL["lateness_tumble"]}) WHERE epoch(window_end) <= (SELECT max(ts) - 2 FROM readings) UNION ALL
    SELECT 'late', id, NULL, NULL, NULL, NULL, slot, msg_offset, ts, temp FROM ({SQL["late_side_output"]})"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    return dict(SQL)
