-- Validated member rows: trimmed, lower-cased email and status, exact copies once.
WITH valid AS (
  SELECT member_id, list_id, lower(trim(email)) AS email, member_rating, optin_time, confirm_time,
         last_changed, unsub_time, lower(trim(status)) AS status, cc, notes
  FROM optin_members
  WHERE optin_time IS NOT NULL
    AND (member_rating IS NULL OR member_rating BETWEEN 1 AND 5)
    AND coalesce(trim(email), '') <> ''
    AND coalesce(lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending'), false))
SELECT DISTINCT * FROM valid
