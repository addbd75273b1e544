"""Reference SQL (DuckDB dialect) stating what the monitoring jobs return."""

from tidemark.jobs.readings_sql import _LATE, _READINGS
from tidemark.operators.mending import ASCII_DIGITS, OTHER_DIGITS

SILENCE_ALERTS_SQL = _READINGS + """
, own AS (
  SELECT seq, key, greatest(m, t) AS now, m,
         max(t) OVER (PARTITION BY key ORDER BY seq) AS last_t,
         lag(seq) OVER (PARTITION BY key ORDER BY seq) AS previous,
         lead(seq) OVER (PARTITION BY key ORDER BY seq) AS following FROM marked
), steps AS (SELECT seq AS past, now FROM own WHERE m IS NULL OR now > m
), turned AS (
  SELECT o.*, CASE WHEN o.now > o.last_t + 3600 THEN o.seq ELSE s.past END AS silent_from
  FROM own o ASOF LEFT JOIN steps s ON o.last_t + 3600 < s.now
), phases AS (
  SELECT *, coalesce(silent_from < following, silent_from IS NOT NULL) AS turns,
         lag(silent_from) OVER (PARTITION BY key ORDER BY seq) < seq AS was_silent FROM turned
), marks AS (
  SELECT *, min(CASE WHEN was_silent AND (silent_from > seq OR silent_from IS NULL) THEN seq END) OVER (
    PARTITION BY key ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS cleared_seq FROM phases
)
SELECT key, last_t, silent_from AS raised_seq, cleared_seq FROM marks
WHERE turns AND NOT (coalesce(was_silent, false) AND silent_from = seq)
"""

VALUE_SPIKES_SQL = _READINGS + """
, sums AS (
  SELECT seq, key, t, value, count(*) OVER w AS n, sum(value::HUGEINT) OVER w AS s, sum(value::HUGEINT * value) OVER w AS q
  FROM readings WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, key, t, value, n AS earlier, s / n AS mean, sqrt((n * q - s * s)::DOUBLE) / n AS sd
FROM sums WHERE n >= 30 AND (n * value - s) * (n * value - s) > 9 * (n * q - s * s)
"""

DEVICE_READINGS_JOINED_SQL = _READINGS + r"""
, parts AS (
  SELECT seq, regexp_extract(key, '(?s)^(.*)\.([^.]*)$', 1) AS device, regexp_extract(key, '(?s)^(.*)\.([^.]*)$', 2) AS measure, t, value
  FROM readings WHERE contains(key, '.')
), points AS (
  SELECT device, measure AS other_measure, t AS other_t, max(seq) AS other_seq, arg_max(value, seq) AS other_value
  FROM parts GROUP BY ALL
), asked AS (
  SELECT p.*, m.other_measure FROM parts p JOIN (SELECT DISTINCT device, other_measure FROM points) m
  ON p.device = m.device AND p.measure <> m.other_measure
)
SELECT seq, a.device, measure, t, value, a.other_measure, other_seq, other_t, other_value
FROM asked a ASOF JOIN points o ON a.device = o.device AND a.other_measure = o.other_measure AND a.t >= o.other_t
"""

LATE_DATA_REPAIR_SQL = _READINGS + _LATE.format(delay=0) + """
SELECT key, ws AS window_start, ws + 10 AS window_end, count(*) AS count, sum(value)::BIGINT AS sum, max(value) AS max,
       list(t ORDER BY t) AS events, count(*) FILTER (WHERE late) AS late_count
FROM w GROUP BY key, ws
"""

FIRST_ARRIVALS_SQL = _READINGS + "SELECT min(seq) AS seq, key, t, value FROM readings GROUP BY key, t, value"

FAST_CLOCK_KEYS_SQL = _READINGS + _LATE.format(delay=3) + """
, blamed AS (
  SELECT r.seq, any_value(r.key) AS late_key, min(e.key) AS key
  FROM w r JOIN marked e ON e.seq < r.seq AND e.t - 13 >= r.ws WHERE r.late
  GROUP BY r.seq HAVING min(e.key) = max(e.key) AND min(e.key) <> any_value(r.key)
)
SELECT key, count(*) AS late_readings, count(DISTINCT late_key) AS late_keys FROM blamed GROUP BY key
"""

TIME_WEIGHTED_HOURLY_AVERAGE_SQL = _READINGS + """
, points AS (SELECT key, t, arg_max(value, seq) AS value FROM readings GROUP BY key, t)
, held AS (
  SELECT *, least(t + 3600, coalesce(lead(t) OVER (PARTITION BY key ORDER BY t), t + 3600)) AS until,
         t - (((t % 3600) + 3600) % 3600) AS h FROM points
), parts AS (
  SELECT key, h AS hour_start, value, least(until, h + 3600) - t AS s FROM held
  UNION ALL SELECT key, h + 3600, value, until - (h + 3600) FROM held WHERE until > h + 3600
)
SELECT key, hour_start, sum(s)::BIGINT AS covered, sum(value * s)::DOUBLE / sum(s) AS average FROM parts GROUP BY key, hour_start
"""

WINDOW_REVISIONS_SQL = _READINGS + _LATE.format(delay=3) + """
, taken AS (SELECT *, CASE WHEN late THEN seq END AS late_seq FROM w WHERE NOT late OR ws + 70 > m - 3)
, running AS (
  SELECT *, count(*) OVER o AS n, sum(value) OVER o AS s, max(value) OVER o AS x,
         count(late_seq) OVER o + (min(late::INT) OVER (PARTITION BY key, ws) = 0)::INT AS revision,
         lead(late) OVER (PARTITION BY key, ws ORDER BY seq) AS next_late
  FROM taken WINDOW o AS (PARTITION BY key, ws ORDER BY seq)
)
SELECT key, ws AS window_start, ws + 10 AS window_end, revision, late_seq, n AS count, s::BIGINT AS sum, x AS max
FROM running WHERE late OR coalesce(next_late, true)
"""

QUARANTINE_REPLAY_SQL = _READINGS + rf"""
, mended AS (
  SELECT f.seq, f.k AS key, c.reason, translate(ts, '{OTHER_DIGITS}', '{ASCII_DIGITS}') AS ts, translate(vs, '{OTHER_DIGITS}', '{ASCII_DIGITS}') AS vs
  FROM fields f JOIN classified c USING (seq) WHERE c.reason IS NOT NULL AND nf >= 3
), numbers AS (
  SELECT *, TRY_CAST(ts AS HUGEINT) AS n, TRY_CAST(vs AS INTEGER) AS value FROM mended
  WHERE regexp_full_match(ts, '[+-]?[0-9]+') AND regexp_full_match(vs, '[+-]?[0-9]+')
), timed AS (
  SELECT *, CASE WHEN n BETWEEN -62135596800 AND 253402300799 THEN n ELSE (n - ((n % 1000) + 1000) % 1000) // 1000 END AS t FROM numbers
)
SELECT seq, key, t::BIGINT AS t, value, reason FROM timed WHERE value IS NOT NULL AND t BETWEEN -62135596800 AND 253402300799
"""

USER_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)
, chains AS (
  SELECT v.user_id, v.ts AS began, c.ts AS clicked, p.ts AS bought FROM e v
  LEFT JOIN e c ON c.user_id = v.user_id AND c.event_type = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
  LEFT JOIN e p ON p.user_id = v.user_id AND p.event_type = 'purchase' AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
  WHERE v.event_type = 'view'
)
SELECT user_id, max(1 + (clicked IS NOT NULL)::INT + (bought IS NOT NULL)::INT) AS steps,
       min(epoch_us(bought) - epoch_us(began)) AS fastest_us
FROM chains GROUP BY user_id
"""
