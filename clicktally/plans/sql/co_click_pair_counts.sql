-- uses: _log_fields
, c AS (SELECT id_value, epoch_s, id_order FROM log WHERE is_click AND epoch_s IS NOT NULL AND id_is_integer)
SELECT a.id_value AS id_low, b.id_value AS id_high, count(*) AS n_pairs
FROM c a JOIN c b ON b.epoch_s BETWEEN a.epoch_s - 1 AND a.epoch_s + 1
WHERE a.id_order < b.id_order GROUP BY 1, 2
