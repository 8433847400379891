-- Distinct opt-ins per list and day, days with opt-ins only.
WITH counts AS (
  SELECT list_id, optin_time, count(DISTINCT member_id)::BIGINT AS optins
  FROM optin_members WHERE optin_time IS NOT NULL GROUP BY ALL)
SELECT * FROM counts
