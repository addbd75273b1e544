"""Reference SQL (DuckDB dialect) stating what the reading jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (``reading_lines``). Tests run them in DuckDB and
compare the results with the Spark jobs as multisets.
"""

# Parsed readings, the shared watermark m, and tumbling windows of 10 s with
# a 3 s delay. The white space class is Python's str.isspace set in RE2 form.
_READINGS = r"""
WITH split AS (
  SELECT seq, received_at, line, string_split(line, ',') AS parts FROM reading_lines
), fields AS (
  SELECT seq, received_at, line, len(parts) AS nf,
    regexp_replace(parts[1], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS k,
    regexp_replace(parts[2], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS ts,
    regexp_replace(parts[3], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS vs
  FROM split
), typed AS (
  SELECT seq, received_at, line, nf, k,
    CASE WHEN regexp_full_match(ts, '[+-]?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS t0,
    CASE WHEN regexp_full_match(vs, '[+-]?[0-9]+') THEN TRY_CAST(vs AS INTEGER) END AS v
  FROM fields
), classified AS (
  SELECT seq, received_at, line, k AS key,
    CASE WHEN t0 BETWEEN -62135596800 AND 253402300799 THEN t0 END AS t, v AS value,
    CASE WHEN line IS NULL THEN 'null'
         WHEN regexp_full_match(line, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*') THEN 'blank'
         WHEN nf <> 3 THEN 'fields'
         WHEN t0 IS NULL OR t0 NOT BETWEEN -62135596800 AND 253402300799 THEN 'time'
         WHEN v IS NULL THEN 'value' END AS reason
  FROM typed
), readings AS (
  SELECT seq, received_at, key, t, value FROM classified WHERE reason IS NULL
), marked AS (
  SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings
)
"""

PARSED_READINGS_SQL = _READINGS + "SELECT seq, key, t, value FROM readings"

REJECTED_READINGS_SQL = _READINGS + "SELECT seq, line, reason FROM classified WHERE reason IS NOT NULL"

READING_OUTCOMES_BY_HOUR_SQL = _READINGS + """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour, coalesce(reason, 'ok') AS outcome,
       count(*) AS lines
FROM classified GROUP BY ALL
"""

SHARED_WATERMARK_SQL = _READINGS + """
SELECT seq, key, t, m, m - 3 AS watermark,
       coalesce(m IS NOT NULL AND t - (((t % 10) + 10) % 10) + 10 <= m - 3, false) AS late
FROM marked
"""

ON_TIME_TUMBLING_WINDOWS_SQL = _READINGS + """
, w AS (SELECT *, t - (((t % 10) + 10) % 10) AS ws FROM marked)
SELECT key, ws AS window_start, ws + 10 AS window_end, count(*) AS count,
       sum(value)::BIGINT AS sum, max(value) AS max, list(t ORDER BY t) AS events
FROM w WHERE NOT coalesce(m IS NOT NULL AND ws + 10 <= m - 3, false)
GROUP BY key, ws
"""

ALL_TUMBLING_WINDOWS_SQL = _READINGS + """
, w AS (SELECT *, t - (((t % 10) + 10) % 10) AS ws FROM readings)
SELECT key, ws AS window_start, ws + 10 AS window_end, count(*) AS count,
       sum(value)::BIGINT AS sum, max(value) AS max, list(t ORDER BY t) AS events
FROM w GROUP BY key, ws
"""

_SLIDING = """
, w AS (
  SELECT r.*, s.ws FROM marked r,
    (SELECT unnest([0, 1]) AS k) ks,
    LATERAL (SELECT r.t - (((r.t % 10) + 10) % 10) - 10 * ks.k AS ws) s
  WHERE r.t < s.ws + 20
)
"""

ON_TIME_SLIDING_WINDOWS_SQL = _READINGS + _SLIDING + """
SELECT key, ws AS window_start, ws + 20 AS window_end, count(*) AS count,
       sum(value)::BIGINT AS sum, max(value) AS max, list(t ORDER BY t) AS events
FROM w WHERE NOT coalesce(m IS NOT NULL AND ws + 20 <= m - 3, false)
GROUP BY key, ws
"""

ALL_SLIDING_WINDOWS_SQL = _READINGS + _SLIDING + """
SELECT key, ws AS window_start, ws + 20 AS window_end, count(*) AS count,
       sum(value)::BIGINT AS sum, max(value) AS max, list(t ORDER BY t) AS events
FROM w GROUP BY key, ws
"""

_BATCH_SESSIONS = """
, ordered AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY key ORDER BY t, seq) <= 7 THEN 0 ELSE 1 END AS new_s
  FROM readings
), numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY key ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM ordered
), sessions AS (
  SELECT key, min(t) AS window_start, max(t) + 7 AS window_end, count(*) AS count,
         sum(value)::BIGINT AS sum, max(value) AS max, list(t ORDER BY t) AS events
  FROM numbered GROUP BY key, sid
)
"""

BATCH_SESSIONS_SQL = _READINGS + _BATCH_SESSIONS + "SELECT * FROM sessions"

SESSION_STATS_BY_KEY_SQL = _READINGS + _BATCH_SESSIONS + """
SELECT key, count(*) AS sessions, sum(count)::BIGINT AS readings,
       max(window_end - window_start) AS longest, avg(window_end - window_start) AS mean_length
FROM sessions GROUP BY key
"""

_LATE = """
, w AS (
  SELECT *, t - (((t % 10) + 10) % 10) AS ws,
         coalesce(m IS NOT NULL AND t - (((t % 10) + 10) % 10) + 10 <= m - {delay}, false) AS late
  FROM marked
)
"""

LATE_DATA_WINDOWS_SQL = _READINGS + _LATE.format(delay=0) + """
SELECT 'window' AS kind, key, ws AS window_start, ws + 10 AS window_end, count(*) AS count,
       sum(value)::BIGINT AS sum, max(value) AS max, list(t ORDER BY t) AS events,
       NULL::BIGINT AS seq, NULL::BIGINT AS t, NULL::INTEGER AS value
FROM w WHERE NOT late GROUP BY key, ws
UNION ALL
SELECT 'late', key, NULL, NULL, NULL, NULL, NULL, NULL, seq, t, value FROM w WHERE late
"""

LATE_READINGS_SQL = _READINGS + _LATE.format(delay=3) + """
SELECT seq, key, t, value, ws AS window_start, ws + 10 AS window_end, m, m - 3 - (ws + 10) AS overshoot
FROM w WHERE late
"""

LATE_COUNTS_BY_KEY_SQL = _READINGS + _LATE.format(delay=3) + """
SELECT key, count(*) AS readings, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_fraction
FROM w GROUP BY key
"""

LATE_EVENTS_BY_WINDOW_SQL = _READINGS + _LATE.format(delay=3) + """
SELECT key, ws AS window_start, ws + 10 AS window_end, count(*) AS count,
       sum(value)::BIGINT AS sum, max(value) AS max, list(t ORDER BY t) AS events
FROM w WHERE late GROUP BY key, ws
"""

WINDOW_RESTATEMENT_SQL = _READINGS + _LATE.format(delay=3) + """
SELECT key, ws AS window_start, ws + 10 AS window_end,
       count(*) FILTER (WHERE NOT late) AS emitted_count, count(*) AS final_count,
       count(*) FILTER (WHERE late) AS missing
FROM w GROUP BY key, ws
"""

LATE_RATE_BY_HOUR_SQL = _READINGS + _LATE.format(delay=3) + """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE late) AS late
FROM w GROUP BY ALL
"""

SHARED_VS_OWN_WATERMARK_SQL = _READINGS + """
, w AS (
  SELECT *, t - (((t % 10) + 10) % 10) + 10 AS we,
         max(t) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_own
  FROM marked
)
SELECT key, count(*) AS readings,
       count(*) FILTER (WHERE m IS NOT NULL AND we <= m - 3) AS late_shared,
       count(*) FILTER (WHERE m_own IS NOT NULL AND we <= m_own - 3) AS late_own
FROM w GROUP BY key
"""

WATERMARK_DELAY_SWEEP_SQL = _READINGS + """
, w AS (SELECT m - (t - (((t % 10) + 10) % 10) + 10) AS slack FROM marked)
SELECT d.delay::BIGINT AS delay, count(*) AS readings,
       count(*) FILTER (WHERE w.slack >= d.delay) AS late,
       count(*) FILTER (WHERE w.slack >= d.delay) / count(*) AS late_fraction
FROM w, (SELECT unnest([0, 1, 3, 10, 30, 60, 300, 900, 3600]) AS delay) d
GROUP BY d.delay
"""

SLIDING_DELAY_SWEEP_SQL = _READINGS + _SLIDING + """
, delays AS (SELECT unnest([0, 1, 3, 10, 30, 60, 300, 900, 3600]) AS delay)
, per_reading AS (
  SELECT seq, any_value(m) AS m, min(ws) + 20 AS e_min, max(ws) + 20 AS e_max, count(*) AS k
  FROM w GROUP BY seq
), by_reading AS (
  SELECT d.delay, count(*) AS readings, sum(k) AS window_rows,
         count(*) FILTER (WHERE e_min <= m - d.delay) AS readings_late_somewhere,
         count(*) FILTER (WHERE e_max <= m - d.delay) AS readings_late_everywhere
  FROM per_reading, delays d GROUP BY d.delay
), by_row AS (
  SELECT d.delay, count(*) FILTER (WHERE w.ws + 20 <= w.m - d.delay) AS late_window_rows
  FROM w, delays d GROUP BY d.delay
)
SELECT r.delay::BIGINT AS delay, r.readings, r.window_rows::BIGINT AS window_rows,
       w.late_window_rows, r.readings_late_somewhere, r.readings_late_everywhere,
       w.late_window_rows / r.window_rows AS late_fraction
FROM by_reading r JOIN by_row w USING (delay)
"""

DELAY_RECOMMENDATION_SQL = _READINGS + """
, w AS (SELECT m - (t - (((t % 10) + 10) % 10) + 10) AS slack FROM marked),
n AS (SELECT count(*) AS readings FROM w),
cand AS (
  SELECT d.delay, (SELECT count(*) FROM w WHERE slack >= d.delay) AS late
  FROM (SELECT 0 AS delay UNION SELECT DISTINCT slack + 1 FROM w WHERE slack >= 0) d
)
SELECT 0.01::DOUBLE AS target, min(delay)::BIGINT AS delay, any_value(n.readings) AS readings,
       arg_min(late, delay) AS late
FROM cand, n WHERE late <= 0.01 * n.readings
"""

LATENESS_HISTOGRAM_SQL = _READINGS + """
, w AS (SELECT CASE WHEN m IS NOT NULL AND m > t THEN m - t ELSE 0 END AS lag FROM marked),
b AS (SELECT * FROM (VALUES (0, 1), (1, 10), (10, 60), (60, 600), (600, 3600), (3600, 86400),
                            (86400, NULL)) v(bucket_low, bucket_high))
SELECT b.bucket_low::BIGINT AS bucket_low, b.bucket_high::BIGINT AS bucket_high,
       count(w.lag) AS readings
FROM b LEFT JOIN w ON w.lag >= b.bucket_low AND (b.bucket_high IS NULL OR w.lag < b.bucket_high)
GROUP BY ALL
"""

READING_KEY_TOTALS_SQL = _READINGS + """
SELECT key, count(*) AS count, sum(value)::BIGINT AS sum, max(value) AS max,
       min(t) AS min_t, max(t) AS max_t
FROM readings GROUP BY key
"""

WINDOW_TEXT_SQL = _READINGS + """
, w AS (SELECT *, t - (((t % 10) + 10) % 10) AS ws FROM marked),
s AS (
  SELECT key, ws, count(*) AS n, sum(value)::BIGINT AS total, max(value) AS mx, list(t ORDER BY t) AS ev
  FROM w WHERE NOT coalesce(m IS NOT NULL AND ws + 10 <= m - 3, false) GROUP BY key, ws
)
SELECT 'WINDOW [' || ws || 's, ' || (ws + 10) || 's) key=' || key || ' count=' || n || ' sum=' || total
       || ' max=' || mx || ' events=[' || array_to_string(ev, ', ') || ']' AS line
FROM s
"""

LATE_DATA_TEXT_SQL = _READINGS + _LATE.format(delay=0) + """
, s AS (
  SELECT key, ws, count(*) AS n, sum(value)::BIGINT AS total, max(value) AS mx, list(t ORDER BY t) AS ev
  FROM w WHERE NOT late GROUP BY key, ws
)
SELECT 'WINDOW [' || ws || 's, ' || (ws + 10) || 's) key=' || key || ' count=' || n || ' sum=' || total
       || ' max=' || mx || ' events=[' || array_to_string(ev, ', ') || ']' AS line
FROM s
UNION ALL
SELECT 'LATE event key=' || key || ' time=' || t || 's value=' || value || ' (side output)' FROM w WHERE late
"""
