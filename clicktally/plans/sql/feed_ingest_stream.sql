-- uses: _feed_fields
SELECT CAST(path AS INTEGER) AS "partition", "offset", make_timestamp(epoch_us(file_mtime)) AS published_at, ts,
       make_timestamp(epoch_s * 1000000) AS event_time, id, flag1 = '1' AS viewed, click = '1' AS clicked,
       flag3 = '1' AS converted, group_key
FROM log WHERE n_fields >= 6
