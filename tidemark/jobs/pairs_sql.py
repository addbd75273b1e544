"""Reference SQL (DuckDB dialect) stating what the pair jobs return."""

_PAIRS = r"""
WITH split AS (
  SELECT seq, line, string_split(line, ',') AS parts FROM pair_lines
), fields AS (
  SELECT seq, line, len(parts) AS nf,
    regexp_replace(parts[1], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS k,
    regexp_replace(parts[2], '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS vs
  FROM split
), classified AS (
  SELECT seq, line, k AS key,
    CASE WHEN regexp_full_match(vs, '[+-]?[0-9]+') THEN TRY_CAST(vs AS INTEGER) END AS value,
    CASE WHEN line IS NULL THEN 'null'
         WHEN regexp_full_match(line, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*') THEN 'blank'
         WHEN nf < 2 THEN 'fields'
         WHEN k = '' THEN 'key'
         WHEN NOT regexp_full_match(vs, '[+-]?[0-9]+') OR TRY_CAST(vs AS INTEGER) IS NULL THEN 'value'
    END AS reason
  FROM fields
), pairs AS (
  SELECT seq, key, value FROM classified WHERE reason IS NULL
), running AS (
  SELECT seq, key, value,
    count(*) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count,
    sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS sum
  FROM pairs
)
"""

PARSED_PAIRS_SQL = _PAIRS + "SELECT seq, key, value FROM pairs"

REJECTED_PAIRS_SQL = _PAIRS + "SELECT seq, line, reason FROM classified WHERE reason IS NOT NULL"

KEYED_RUNNING_AVERAGE_SQL = _PAIRS + "SELECT seq, key, value, count, sum, sum / count AS avg FROM running"

FINAL_KEYED_AVERAGE_SQL = _PAIRS + """
SELECT key, count(*) AS count, sum(value)::BIGINT AS sum, sum(value) / count(*) AS avg
FROM pairs GROUP BY key
"""

# avg rounded half away from zero to two decimals, in integer arithmetic.
RUNNING_AVERAGE_TEXT_SQL = _PAIRS + """
, h AS (SELECT *, (abs(sum)::HUGEINT * 200 + count) // (2 * count) AS hundredths FROM running)
SELECT key || ': value=' || value || ' -> count=' || count || ' sum=' || sum || ' avg='
       || CASE WHEN sum < 0 THEN '-' ELSE '' END || (hundredths // 100)::VARCHAR || '.'
       || lpad((hundredths % 100)::VARCHAR, 2, '0') AS line
FROM h
"""
