-- uses: _log_fields
, r AS (SELECT * FROM log WHERE n_fields >= 6 AND id <> '' AND epoch_s IS NOT NULL),
g AS (SELECT *, coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s) > 1800, true) AS starts FROM r),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY epoch_s, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT id, to_timestamp(min(epoch_s)) AS session_start, to_timestamp(max(epoch_s)) AS session_end, count(*) AS n_rows,
       count_if(flag1 = '1') AS n_flag1, count_if(click = '1') AS n_click, count_if(flag3 = '1') AS n_flag3
FROM s GROUP BY id, session
