-- uses: _log_fields _rings
, v AS (
  SELECT CASE WHEN ltrim(regexp_replace(t, '^[+-]', ''), '0') = '' THEN '0' WHEN starts_with(t, '-') THEN '-' || ltrim(substr(t, 2), '0')
              ELSE ltrim(regexp_replace(t, '^[+]', ''), '0') END AS id, verdict, reviewed_at, review_id
  FROM (SELECT *, trim(user_id, ' ') AS t FROM id_reviews) WHERE regexp_full_match(t, '[+-]?[0-9]+')
),
bots AS (SELECT id FROM v GROUP BY id HAVING lower(arg_max(coalesce(verdict, ''), (reviewed_at, review_id))) = 'bot')
SELECT group_key, count(*) AS n_click, count(bots.id) AS n_bot, count(rings.id) AS n_ring,
       count_if(bots.id IS NULL AND rings.id IS NULL) AS n_left
FROM log LEFT JOIN bots ON bots.id = id_value LEFT JOIN rings ON rings.id = id_value
WHERE n_fields >= 6 AND click = '1' GROUP BY group_key
