-- uses: _log_fields
, c AS (SELECT epoch_s, id_order FROM log WHERE is_click AND epoch_s IS NOT NULL AND id_is_integer),
p AS (SELECT abs(a.epoch_s - b.epoch_s) AS apart FROM c a JOIN c b ON b.epoch_s BETWEEN a.epoch_s - 9 AND a.epoch_s + 9 WHERE a.id_order < b.id_order)
SELECT w AS within_s, (SELECT count(*) FROM p WHERE apart < w) AS n_pairs FROM (VALUES (1), (2), (5), (10)) t(w)
