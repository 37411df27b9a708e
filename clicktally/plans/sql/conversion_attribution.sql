-- uses: _log_fields
, r AS (SELECT * FROM log WHERE n_fields >= 6 AND id <> '' AND epoch_s IS NOT NULL),
c AS (SELECT id, epoch_s, min(group_key) AS click_key FROM r WHERE click = '1' GROUP BY ALL)
SELECT v.path, v."offset", v.id, to_timestamp(v.epoch_s) AS converted_at, to_timestamp(c.epoch_s) AS clicked_at,
       CASE WHEN v.click = '1' THEN v.group_key ELSE c.click_key END AS click_key
FROM r v ASOF LEFT JOIN c ON v.id = c.id AND v.epoch_s >= c.epoch_s
WHERE v.flag3 = '1'
