-- uses: _corpus_tokens
, c AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT row_number() OVER (ORDER BY word) AS pos, word, n FROM c
