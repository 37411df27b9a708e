-- uses: _log_fields
, c AS (SELECT group_key, count_if(click = '1') AS n_click FROM log WHERE n_fields >= 6 GROUP BY group_key)
SELECT CAST(row_number() OVER (ORDER BY n_click DESC, group_key) AS INTEGER) AS rank, group_key, n_click
FROM c ORDER BY n_click DESC, group_key LIMIT 20
