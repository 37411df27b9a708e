-- uses: _log_fields
, c AS (SELECT id, epoch_s FROM log WHERE is_click AND epoch_s IS NOT NULL)
SELECT a.id, count(*) AS n_pairs
FROM c a JOIN c b ON b.epoch_s BETWEEN a.epoch_s - 1 AND a.epoch_s + 1
WHERE a.id <> b.id GROUP BY a.id
