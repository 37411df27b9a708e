-- uses: _corpus_tokens
, l AS (
  SELECT path, count(*) AS n_lines, count_if(len(toks) = 0) AS n_blank, sum(len(toks)) AS n_tokens,
         max(octet_length(encode(value))) AS max_line_bytes
  FROM corpus GROUP BY path
), w AS (SELECT path, count(DISTINCT word) AS n_words FROM tokens GROUP BY path)
SELECT l.path, n_lines, n_blank, n_tokens, coalesce(n_words, 0) AS n_words, max_line_bytes
FROM l LEFT JOIN w USING (path)
