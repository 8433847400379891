-- Addresses subscribed to both of two lists, from each member's latest valid row.
WITH rows AS (
  SELECT DISTINCT * REPLACE (lower(trim(email)) AS email, lower(trim(status)) AS status) FROM optin_members
  WHERE optin_time IS NOT NULL AND (member_rating IS NULL OR member_rating BETWEEN 1 AND 5) AND trim(email) <> ''
    AND lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending')),
current AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_changed DESC NULLS LAST, confirm_time DESC NULLS LAST,
    status DESC NULLS LAST, member_rating DESC NULLS LAST, list_id DESC NULLS LAST, email DESC NULLS LAST) = 1),
pairs AS (SELECT DISTINCT email, list_id FROM current WHERE status = 'subscribed'),
sizes AS (SELECT list_id, count(*) AS n FROM pairs GROUP BY ALL),
shared AS (
  SELECT a.list_id AS list_a, b.list_id AS list_b, count(*) AS shared
  FROM pairs a JOIN pairs b ON a.email = b.email AND a.list_id < b.list_id GROUP BY ALL)
SELECT list_a, list_b, shared, a.n AS addresses_a, b.n AS addresses_b, shared / (a.n + b.n - shared) AS jaccard
FROM shared JOIN sizes a ON a.list_id = list_a JOIN sizes b ON b.list_id = list_b
