-- Shared CTEs: corpus_lines with their tokens.
WITH corpus AS (
  SELECT path, "offset", value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM corpus_lines
), tokens AS (
  SELECT path, "offset", unnest(toks) AS word FROM corpus
)
