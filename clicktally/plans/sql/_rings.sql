-- Ids that click together three times or more, and the smallest id that each can reach.
, c AS (SELECT id_value, epoch_s, id_order FROM log WHERE is_click AND epoch_s IS NOT NULL AND id_is_integer),
links AS (
  SELECT a.id_value AS x, b.id_value AS y
  FROM c a JOIN c b ON b.epoch_s BETWEEN a.epoch_s - 1 AND a.epoch_s + 1
  WHERE a.id_order < b.id_order GROUP BY ALL HAVING count(*) >= 3
),
both_ways AS (SELECT x, y FROM links UNION SELECT y, x FROM links),
reach AS (
  WITH RECURSIVE r(id, other) AS (SELECT x, x FROM both_ways UNION SELECT r.id, b.y FROM r JOIN both_ways b ON b.x = r.other)
  SELECT * FROM r
),
orders AS (SELECT DISTINCT id_value, id_order FROM c),
rings AS (SELECT id, arg_min(other, id_order) AS ring, count(*) AS ring_size FROM reach JOIN orders ON orders.id_value = other GROUP BY id)
