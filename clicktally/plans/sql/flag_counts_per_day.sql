-- uses: _log_fields
SELECT CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day, group_key,
       count_if(flag1 = '1') AS n_flag1, count_if(click = '1') AS n_click, count_if(flag3 = '1') AS n_flag3
FROM log WHERE n_fields >= 6 AND epoch_s IS NOT NULL GROUP BY 1, 2
