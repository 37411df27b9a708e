-- Shared CTEs: activity_feed records, each (partition, offset) once, parsed like log lines.
-- path holds the feed partition and file_mtime the publication time.
WITH log_text AS (
  SELECT path, "offset", value, file_mtime,
         CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM (SELECT DISTINCT "partition" AS path, "offset", value, published_at AS file_mtime FROM activity_feed)
), log_split AS (
  SELECT *, regexp_replace(line, ',+$', '') AS t FROM log_text
), log_rows AS (
  SELECT path, "offset", value, file_mtime, line,
         CASE WHEN t = '' THEN 0 ELSE len(string_split(t, ',')) END AS n_fields,
         string_split(t, ',') AS parts
  FROM log_split
), log_named AS (
  SELECT path, "offset", value, file_mtime, line, n_fields,
         CASE WHEN n_fields >= 1 THEN parts[1] END AS ts,
         CASE WHEN n_fields >= 2 THEN parts[2] END AS id,
         CASE WHEN n_fields >= 3 THEN parts[3] END AS flag1,
         CASE WHEN n_fields >= 4 THEN parts[4] END AS click,
         CASE WHEN n_fields >= 5 THEN parts[5] END AS flag3,
         CASE WHEN n_fields >= 6 THEN parts[6] END AS group_key
  FROM log_rows
), log_dt AS (
  SELECT *,
         TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 1) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 2) AS INTEGER) AS mo,
         TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 3) AS INTEGER) AS d,
         TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 4) AS INTEGER) AS hh,
         TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 5) AS INTEGER) AS mi,
         TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 6) AS INTEGER) AS ss
  FROM log_named
), log_ok AS (
  SELECT *,
         coalesce(regexp_matches(ts, '^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+')
           AND y BETWEEN 1 AND 9999 AND mo BETWEEN 1 AND 12 AND hh <= 23 AND mi <= 59 AND ss <= 59
           AND d BETWEEN 1 AND day(last_day(make_date(least(greatest(y, 1), 9999), least(greatest(mo, 1), 12), 1))), false) AS time_ok
  FROM log_dt
), log_events AS (
  SELECT path, "offset", value, file_mtime, line, n_fields, ts, id, flag1, click, flag3, group_key,
         CASE WHEN time_ok THEN
           CAST(date_diff('day', DATE '1970-01-01', make_date(y, mo, d)) AS BIGINT) * 86400
           + hh * 3600 + mi * 60 + ss END AS epoch_s,
         coalesce(n_fields >= 4 AND click = '1' AND id <> '', false) AS is_click,
         coalesce(regexp_full_match(id, '[+-]?[0-9]+'), false) AS id_is_integer
  FROM log_ok
), log_ids AS (
  SELECT *,
         CASE WHEN NOT id_is_integer THEN NULL
              WHEN ltrim(regexp_replace(id, '^[+-]', ''), '0') = '' THEN '0'
              WHEN starts_with(id, '-') THEN '-' || ltrim(substr(id, 2), '0')
              ELSE ltrim(regexp_replace(id, '^[+]', ''), '0') END AS id_value
  FROM log_events
), log AS (
  SELECT *,
         CASE WHEN id_value IS NULL THEN NULL
              WHEN id_value = '0' THEN '1'
              WHEN starts_with(id_value, '-') THEN '0' || lpad(CAST(99999 - length(id_value) + 1 AS VARCHAR), 5, '0')
                   || translate(substr(id_value, 2), '0123456789', '9876543210')
              ELSE '2' || lpad(CAST(length(id_value) AS VARCHAR), 5, '0') || id_value END AS id_order
  FROM log_ids
)
