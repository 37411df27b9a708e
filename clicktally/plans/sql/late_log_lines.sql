-- uses: _log_fields
SELECT path, count(epoch_s) AS n_timed,
       count(*) FILTER (WHERE epoch_us(file_mtime) - epoch_s * 1000000 > CAST(36 AS BIGINT) * 3600 * 1000000) AS n_late,
       max(CAST(floor((epoch_us(file_mtime) - epoch_s * 1000000) / 1000000) AS BIGINT)) AS max_lag_s
FROM log GROUP BY path
