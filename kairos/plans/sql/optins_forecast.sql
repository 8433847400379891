-- Daily opt-ins per list with a two-month trend-plus-weekday forecast.
WITH counts AS (
  SELECT list_id, optin_time, count(DISTINCT member_id)::BIGINT AS optins
  FROM optin_members WHERE optin_time IS NOT NULL GROUP BY ALL),
bounds AS (SELECT list_id, min(optin_time) AS lo, max(optin_time) AS hi FROM counts GROUP BY ALL),
spine AS (SELECT list_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS optin_time FROM bounds),
series AS (
  SELECT s.list_id, s.optin_time, coalesce(c.optins, 0)::BIGINT AS optins
  FROM spine s LEFT JOIN counts c USING (list_id, optin_time)),
rows AS (SELECT list_id, dayofweek(optin_time) + 1 AS weekday, epoch(optin_time::TIMESTAMP)::DOUBLE AS t, optins::DOUBLE AS y FROM series),
w AS (SELECT list_id, weekday, avg(t) AS mean_t, avg(y) AS mean_y, regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy FROM rows GROUP BY ALL),
m AS (SELECT *, CASE WHEN sum(sxx) OVER (PARTITION BY list_id) <> 0
       THEN sum(sxy) OVER (PARTITION BY list_id) / sum(sxx) OVER (PARTITION BY list_id) END AS slope FROM w),
last AS (SELECT list_id, max(optin_time) AS last FROM series GROUP BY ALL),
future AS (SELECT list_id, unnest(generate_series(last + INTERVAL 1 DAY, last + INTERVAL 2 MONTH, INTERVAL 1 DAY))::DATE AS optin_time FROM last)
SELECT list_id, optin_time, optins::DOUBLE AS optins, 'actual' AS type FROM series
UNION ALL
SELECT f.list_id, f.optin_time, m.mean_y + m.slope * (epoch(f.optin_time::TIMESTAMP) - m.mean_t) AS optins, 'prediction' AS type
FROM future f LEFT JOIN m ON m.list_id = f.list_id AND m.weekday = dayofweek(f.optin_time) + 1
