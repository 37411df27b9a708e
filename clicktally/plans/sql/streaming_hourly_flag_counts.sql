-- uses: _feed_fields
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS window_start, group_key,
       count_if(flag1 = '1') AS n_flag1, count_if(click = '1') AS n_click, count_if(flag3 = '1') AS n_flag3
FROM log WHERE n_fields >= 6 AND epoch_s IS NOT NULL AND epoch_us(file_mtime) // 1000000 - epoch_s <= 21600
GROUP BY 1, 2
