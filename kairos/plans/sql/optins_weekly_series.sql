-- Distinct (member, day) opt-ins per list and Sunday-start week.
WITH pairs AS (SELECT DISTINCT list_id, member_id, optin_time FROM optin_members WHERE optin_time IS NOT NULL)
SELECT list_id, (optin_time - CAST(dayofweek(optin_time) AS INTEGER))::DATE AS optin_time, count(*)::BIGINT AS optins
FROM pairs GROUP BY ALL
