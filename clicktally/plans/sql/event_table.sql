-- uses: _log_fields
SELECT DISTINCT path, "offset", ts, make_timestamp(epoch_s * 1000000) AS event_time, id,
       flag1 = '1' AS viewed, click = '1' AS clicked, flag3 = '1' AS converted, group_key, CAST(n_fields AS INTEGER) AS n_fields
FROM log WHERE n_fields >= 6
