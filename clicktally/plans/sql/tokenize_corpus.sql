-- uses: _corpus_tokens
SELECT path, "offset", CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM corpus
