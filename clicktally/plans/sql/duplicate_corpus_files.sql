-- uses: _corpus_tokens
, content AS (SELECT path, string_agg(value, chr(10) ORDER BY "offset") AS body, count(*) AS n FROM corpus GROUP BY path),
g AS (SELECT body, n, min(path) AS group_first, count(*) AS n_files FROM content GROUP BY body, n HAVING count(*) >= 2)
SELECT content.path, g.group_first, g.n_files FROM content JOIN g USING (body, n)
