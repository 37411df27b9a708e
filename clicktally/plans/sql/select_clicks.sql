-- uses: _log_fields
SELECT path, "offset", ts, id FROM log WHERE is_click
