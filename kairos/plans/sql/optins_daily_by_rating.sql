-- Daily distinct opt-ins per list and each member's latest rating.
WITH rows AS (SELECT * FROM optin_members WHERE optin_time IS NOT NULL),
ratings AS (
  SELECT member_id, member_rating FROM rows
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_changed DESC NULLS LAST, member_rating DESC NULLS LAST) = 1),
pairs AS (SELECT DISTINCT member_id, list_id, optin_time FROM rows)
SELECT p.list_id, r.member_rating, p.optin_time, count(*)::BIGINT AS optins
FROM pairs p JOIN ratings r USING (member_id) GROUP BY ALL
