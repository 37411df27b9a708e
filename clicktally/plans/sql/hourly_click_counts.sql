-- uses: _log_fields
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS hour, count(*) AS n_clicks, count(DISTINCT id) AS n_ids
FROM log WHERE is_click AND epoch_s IS NOT NULL GROUP BY 1
