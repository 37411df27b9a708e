-- uses: _log_fields
, r AS (
  SELECT file_mtime, 'short' AS reason FROM log WHERE n_fields < 6
  UNION ALL SELECT file_mtime, 'bad_time' FROM log WHERE is_click AND epoch_s IS NULL
  UNION ALL SELECT file_mtime, 'bad_id' FROM log WHERE is_click AND epoch_s IS NOT NULL AND NOT id_is_integer
)
SELECT CAST(make_timestamp(epoch_us(file_mtime)) AS DATE) AS day, reason, count(*) AS n_lines FROM r GROUP BY ALL
