-- uses: _corpus_tokens
, t AS (
  SELECT path, CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line FROM corpus
)
SELECT line, count(*) AS n_rows, count(DISTINCT path) AS n_files FROM t
WHERE regexp_matches(line, '[^ \t\n\r\f]') GROUP BY line HAVING count(*) >= 2
