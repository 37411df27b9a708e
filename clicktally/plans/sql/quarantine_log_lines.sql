-- uses: _log_fields
SELECT path, "offset", value, 'short' AS reason FROM log WHERE n_fields < 6
UNION ALL
SELECT path, "offset", value, 'bad_time' FROM log WHERE is_click AND epoch_s IS NULL
UNION ALL
SELECT path, "offset", value, 'bad_id' FROM log WHERE is_click AND epoch_s IS NOT NULL AND NOT id_is_integer
