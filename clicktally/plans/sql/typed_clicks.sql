-- uses: _log_fields
SELECT path, "offset", ts, id, epoch_s, id_is_integer FROM log WHERE is_click AND epoch_s IS NOT NULL
