-- uses: _corpus_tokens
, p AS (SELECT path, "offset", unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM corpus)
SELECT word, path, count(*) AS n, list({'offset': "offset", 'pos': pos} ORDER BY "offset", pos) AS places FROM p GROUP BY word, path
