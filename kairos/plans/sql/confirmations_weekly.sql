-- Distinct (member, confirmation day) per list and Sunday-start week.
WITH pairs AS (SELECT DISTINCT list_id, member_id, confirm_time FROM optin_members WHERE confirm_time IS NOT NULL)
SELECT list_id, (confirm_time - CAST(dayofweek(confirm_time) AS INTEGER))::DATE AS confirm_time, count(*)::BIGINT AS confirmations
FROM pairs GROUP BY ALL
