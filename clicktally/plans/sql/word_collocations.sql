-- uses: _corpus_tokens
, z AS (SELECT unnest(list_zip(toks[:-2], toks[2:])) AS z FROM corpus WHERE len(toks) > 1),
p AS (SELECT z[1] AS word_a, z[2] AS word_b FROM z),
a AS (SELECT word_a, count(*) AS n_a FROM p GROUP BY 1),
b AS (SELECT word_b, count(*) AS n_b FROM p GROUP BY 1)
SELECT word_a, word_b, count(*) AS n, count(*)::DOUBLE * (SELECT count(*) FROM p) / (any_value(n_a)::DOUBLE * any_value(n_b)) AS lift
FROM p JOIN a USING (word_a) JOIN b USING (word_b)
GROUP BY word_a, word_b
HAVING count(*) >= 5 AND count(*)::HUGEINT * (SELECT count(*) FROM p) > any_value(n_a)::HUGEINT * any_value(n_b)
