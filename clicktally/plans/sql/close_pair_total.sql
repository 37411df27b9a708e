-- uses: _log_fields
, c AS (SELECT id, epoch_s, id_order, id_is_integer FROM log WHERE is_click AND epoch_s IS NOT NULL)
SELECT count_if(a.id_is_integer AND b.id_is_integer AND a.id_order < b.id_order) AS n_pairs,
       count_if(a.id <> b.id) AS n_directed
FROM c a JOIN c b ON b.epoch_s BETWEEN a.epoch_s - 1 AND a.epoch_s + 1
