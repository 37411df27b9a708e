-- uses: _log_fields
SELECT path, "offset", ts, id, flag1, click, flag3, group_key FROM log WHERE n_fields >= 6
