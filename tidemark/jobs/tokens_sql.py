"""Reference SQL (DuckDB dialect) stating what the token jobs return."""

_TOKENS = r"""
WITH pieces AS (
  SELECT seq, list_filter(regexp_split_to_array(line, '[,\t\n\x0B\f\r ]+'),
                          lambda x: NOT regexp_full_match(x, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]*')) AS l
  FROM token_lines
), tokens AS (
  SELECT seq, unnest(range(len(l)))::INTEGER AS pos, unnest(l) AS token FROM pieces
), routed AS (
  SELECT seq, pos, token,
    CASE WHEN NOT regexp_full_match(token, '[+-]?[0-9]+') OR TRY_CAST(token AS BIGINT) IS NULL
         THEN 'invalid' WHEN TRY_CAST(token AS BIGINT) < 0 THEN 'negative' ELSE 'valid' END AS route,
    CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS number
  FROM tokens
)
"""

ROUTED_TOKENS_SQL = _TOKENS + "SELECT seq, pos, token, route, number FROM routed"

ROUTE_COUNTS_SQL = _TOKENS + """
SELECT route, count(*) AS tokens, count(DISTINCT token) AS distinct_tokens FROM routed GROUP BY route
"""

ROUTE_TEXT_SQL = _TOKENS + """
SELECT CASE route WHEN 'valid' THEN 'VALID (main output): ' || number
                  WHEN 'negative' THEN 'NEGATIVE (side output): ' || number
                  ELSE 'INVALID (side output): ''' || token || ''' is not a number' END AS line
FROM routed
"""
