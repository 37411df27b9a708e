-- uses: _log_fields
SELECT group_key, count(*) AS n_rows, count(DISTINCT CASE WHEN id <> '' THEN id END) AS n_ids
FROM log WHERE n_fields >= 6 GROUP BY group_key
