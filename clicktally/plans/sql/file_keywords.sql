-- uses: _corpus_tokens
, c AS (SELECT path, word, count(*) AS n FROM tokens GROUP BY ALL),
d AS (SELECT word, count(*) AS n_files FROM c GROUP BY 1),
w AS (
  SELECT path, word, n, n * ln((SELECT count(DISTINCT path) FROM corpus_lines)::DOUBLE / n_files) AS weight
  FROM c JOIN d USING (word) WHERE n_files < (SELECT count(DISTINCT path) FROM corpus_lines)
)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY round(weight, 6) DESC, word) AS rank, word, n, weight
FROM w QUALIFY rank <= 10
