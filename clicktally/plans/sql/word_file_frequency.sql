-- uses: _corpus_tokens
SELECT word, count(DISTINCT path) AS n_files, count(*) AS n FROM tokens GROUP BY word
