-- uses: _log_fields
SELECT path, count(*) AS n_rows, count_if(n_fields < 6) AS n_short, count_if(is_click) AS n_clicks,
       count_if(is_click AND epoch_s IS NULL) AS n_bad_time,
       count_if(is_click AND epoch_s IS NOT NULL AND NOT id_is_integer) AS n_bad_id
FROM log GROUP BY path
