-- uses: _log_fields
, w AS (
  SELECT DISTINCT id, CAST(date_trunc('week', make_timestamp(epoch_s * 1000000)) AS DATE) AS week FROM log WHERE is_click AND epoch_s IS NOT NULL
),
f AS (SELECT id, min(week) AS cohort_week FROM w GROUP BY id),
n AS (SELECT cohort_week, count(*) AS n_cohort FROM f GROUP BY 1)
SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_later, any_value(n_cohort) AS n_cohort, count(*) AS n_active
FROM w JOIN f USING (id) JOIN n USING (cohort_week) GROUP BY 1, 2
