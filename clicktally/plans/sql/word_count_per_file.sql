-- uses: _corpus_tokens
SELECT path, word, count(*) AS n FROM tokens GROUP BY path, word
