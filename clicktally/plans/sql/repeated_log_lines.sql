-- uses: _log_fields
SELECT line, count(*) AS n_rows, count(DISTINCT path) AS n_paths FROM log GROUP BY line HAVING count(*) >= 2
