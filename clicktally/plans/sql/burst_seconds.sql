-- uses: _log_fields
SELECT make_timestamp(epoch_s * 1000000) AS second, count(*) AS n_clicks, count(DISTINCT id) AS n_ids
FROM log WHERE is_click AND epoch_s IS NOT NULL GROUP BY epoch_s HAVING count(DISTINCT id) >= 5
