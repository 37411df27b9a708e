-- uses: _corpus_tokens
SELECT (SELECT count(DISTINCT path) FROM corpus) AS n_files,
       (SELECT count(*) FROM corpus) AS n_lines,
       (SELECT count_if(len(toks) = 0) FROM corpus) AS n_blank,
       (SELECT coalesce(sum(octet_length(encode(value))), 0) FROM corpus) AS n_bytes,
       (SELECT count(*) FROM tokens) AS n_tokens,
       (SELECT count(DISTINCT word) FROM tokens) AS n_words
