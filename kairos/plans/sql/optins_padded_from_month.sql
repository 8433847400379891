-- Daily opt-ins per list padded with 0 from 2022-01-01 to the last opt-in; earlier days kept.
WITH counts AS (
  SELECT list_id, optin_time, count(DISTINCT member_id)::BIGINT AS optins
  FROM optin_members WHERE optin_time IS NOT NULL GROUP BY ALL),
bounds AS (SELECT list_id, max(optin_time) AS hi FROM counts GROUP BY ALL),
spine AS (SELECT list_id, unnest(generate_series(DATE '2022-01-01', hi, INTERVAL 1 DAY))::DATE AS optin_time FROM bounds)
SELECT coalesce(s.list_id, c.list_id) AS list_id, coalesce(s.optin_time, c.optin_time) AS optin_time,
       coalesce(c.optins, 0)::BIGINT AS optins
FROM spine s FULL JOIN counts c USING (list_id, optin_time)
