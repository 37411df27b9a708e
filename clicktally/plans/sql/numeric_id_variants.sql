-- uses: _log_fields
, per_text AS (
  SELECT id_value, id AS id_text, count(*) AS n_rows FROM log WHERE is_click AND id_is_integer GROUP BY 1, 2
)
SELECT * FROM per_text WHERE id_value IN (SELECT id_value FROM per_text GROUP BY 1 HAVING count(*) >= 2)
