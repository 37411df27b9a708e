-- uses: _log_fields
SELECT group_key, count_if(flag1 = '1') AS n_flag1, count_if(click = '1') AS n_click,
       count_if(click = '1') / count_if(flag1 = '1') AS ctr
FROM log WHERE n_fields >= 6 GROUP BY group_key HAVING count_if(flag1 = '1') > 0
