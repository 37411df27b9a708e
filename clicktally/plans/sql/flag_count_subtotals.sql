-- uses: _log_fields
, r AS (
  SELECT CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day, group_key, flag1, click, flag3,
         CASE WHEN len(string_split(path, '/')) > 2 THEN string_split(path, '/')[2] ELSE '' END AS host
  FROM log WHERE n_fields >= 6 AND epoch_s IS NOT NULL
)
SELECT day, host, group_key, count(*) AS n_rows,
       count_if(flag1 = '1') AS n_flag1, count_if(click = '1') AS n_click, count_if(flag3 = '1') AS n_flag3
FROM r GROUP BY CUBE (day, host, group_key) HAVING count(*) > 0
