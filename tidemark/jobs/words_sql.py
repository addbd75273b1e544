"""Reference SQL (DuckDB dialect) stating what the word jobs return.

DuckDB lower-cases dotted capital I to a plain i; the full Unicode mapping
gives i plus a combining dot above (U+0307), so that letter is mapped first.
"""

_WORDS = r"""
WITH pieces AS (
  SELECT doc_id, line_no,
    list_filter(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+'),
                lambda x: x <> '') AS l
  FROM text_lines
), words AS (
  SELECT doc_id, line_no, unnest(range(len(l)))::INTEGER AS pos, unnest(l) AS word FROM pieces
), counts AS (
  SELECT word, count(*) AS count FROM words GROUP BY word
)
"""

FINAL_WORD_COUNTS_SQL = _WORDS + "SELECT word, count FROM counts"

ROLLING_WORD_COUNTS_SQL = _WORDS + """
SELECT doc_id, line_no, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, line_no, pos) AS count
FROM words
"""

WORD_COUNT_TEXT_SQL = _WORDS + "SELECT word || ' -> ' || count AS line FROM counts"
