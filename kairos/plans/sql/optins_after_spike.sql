-- The padded daily series from 2022-11-26 on.
WITH counts AS (
  SELECT list_id, optin_time, count(DISTINCT member_id)::BIGINT AS optins
  FROM optin_members WHERE optin_time IS NOT NULL GROUP BY ALL),
bounds AS (SELECT list_id, min(optin_time) AS lo, max(optin_time) AS hi FROM counts GROUP BY ALL),
spine AS (SELECT list_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS optin_time FROM bounds),
series AS (
  SELECT s.list_id, s.optin_time, coalesce(c.optins, 0)::BIGINT AS optins
  FROM spine s LEFT JOIN counts c USING (list_id, optin_time))
SELECT * FROM series WHERE optin_time >= DATE '2022-11-26'
