-- uses: _log_fields
SELECT id, make_timestamp(min(epoch_s) * 1000000) AS first_click, make_timestamp(max(epoch_s) * 1000000) AS last_click,
       count(*) AS n_clicks
FROM log WHERE is_click AND epoch_s IS NOT NULL GROUP BY id
