-- uses: _log_fields _rings
, m AS (
  SELECT ring, ring_size, id_value, group_key, CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM log JOIN rings ON rings.id = id_value WHERE is_click AND epoch_s IS NOT NULL
),
d AS (SELECT ring, day, count(*) AS n_clicks FROM m GROUP BY ALL),
k AS (SELECT ring, group_key FROM m WHERE group_key <> '' GROUP BY ALL HAVING count(DISTINCT id_value) > 1)
SELECT ring, any_value(ring_size) AS n_ids, count(*) AS n_clicks,
       (SELECT list({'day': day, 'n_clicks': n_clicks} ORDER BY day) FROM d WHERE d.ring = m.ring) AS days,
       coalesce((SELECT list(group_key ORDER BY group_key) FROM k WHERE k.ring = m.ring), []) AS shared_keys
FROM m GROUP BY ring
