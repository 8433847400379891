-- Current members as they stood at the end of 2023-06-30.
WITH valid AS (
  SELECT member_id, list_id, lower(trim(email)) AS email, member_rating, optin_time, confirm_time,
         last_changed, unsub_time, lower(trim(status)) AS status, cc, notes
  FROM optin_members
  WHERE optin_time IS NOT NULL
    AND (member_rating IS NULL OR member_rating BETWEEN 1 AND 5)
    AND coalesce(trim(email), '') <> ''
    AND coalesce(lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending'), false))
SELECT * FROM valid
WHERE last_changed <= DATE '2023-06-30'
QUALIFY row_number() OVER (PARTITION BY member_id
  ORDER BY last_changed DESC NULLS LAST, confirm_time DESC NULLS LAST, status DESC NULLS LAST,
           member_rating DESC NULLS LAST, list_id DESC NULLS LAST, email DESC NULLS LAST, optin_time DESC NULLS LAST,
           unsub_time DESC NULLS LAST, cc DESC NULLS LAST, notes DESC NULLS LAST) = 1
