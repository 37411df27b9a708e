-- uses: _log_fields
, c AS (SELECT epoch_s, id_order FROM log WHERE is_click AND epoch_s IS NOT NULL AND id_is_integer),
p AS (
  SELECT a.epoch_s, count(*) AS n_pairs FROM c a JOIN c b ON b.epoch_s BETWEEN a.epoch_s - 1 AND a.epoch_s + 1
  WHERE a.id_order < b.id_order GROUP BY a.epoch_s
)
SELECT CAST(row_number() OVER (ORDER BY n_pairs DESC, epoch_s) AS INTEGER) AS rank,
       make_timestamp(epoch_s * 1000000) AS second, n_pairs
FROM p ORDER BY n_pairs DESC, epoch_s LIMIT 20
