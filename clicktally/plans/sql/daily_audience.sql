-- uses: _log_fields
SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, group_key, count(*) AS n_rows,
       count(DISTINCT nullif(id, '')) AS n_ids, count(DISTINCT CASE WHEN click = '1' THEN nullif(id, '') END) AS n_click_ids,
       max(file_mtime) AS last_landed
FROM log WHERE n_fields >= 6 AND epoch_s IS NOT NULL GROUP BY ALL
