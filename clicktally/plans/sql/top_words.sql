-- uses: _corpus_tokens
, c AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 100
