-- uses: _log_fields
, texts AS (SELECT DISTINCT line, n_fields, flag1, click, flag3, group_key FROM log)
SELECT group_key, count_if(flag1 = '1') AS n_flag1, count_if(click = '1') AS n_click, count_if(flag3 = '1') AS n_flag3
FROM texts WHERE n_fields >= 6 GROUP BY group_key
