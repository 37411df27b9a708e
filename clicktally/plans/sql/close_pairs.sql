-- uses: _log_fields
, c AS (SELECT ts, id, epoch_s, id_order FROM log WHERE is_click AND epoch_s IS NOT NULL AND id_is_integer)
SELECT a.ts AS ts_a, a.id AS id_a, b.id AS id_b
FROM c a JOIN c b ON b.epoch_s BETWEEN a.epoch_s - 1 AND a.epoch_s + 1
WHERE a.id_order < b.id_order
