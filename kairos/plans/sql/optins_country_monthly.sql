-- Distinct opt-ins per list, calendar month and the country of each member's latest row.
WITH rows AS (SELECT *, upper(trim(cc)) AS country FROM optin_members WHERE optin_time IS NOT NULL),
latest AS (
  SELECT member_id, country FROM rows
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_changed DESC NULLS LAST, country DESC NULLS LAST) = 1),
pairs AS (SELECT DISTINCT member_id, list_id, optin_time FROM rows)
SELECT p.list_id, l.country AS cc, date_trunc('month', p.optin_time)::DATE AS month, count(*)::BIGINT AS optins
FROM pairs p JOIN latest l USING (member_id) GROUP BY ALL
