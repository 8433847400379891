-- Member rows failing validation, with the first rule they break.
SELECT member_id, list_id, email, status, reason FROM (
  SELECT *, CASE
      WHEN optin_time IS NULL THEN 'no_optin'
      WHEN member_rating IS NOT NULL AND (member_rating < 1 OR member_rating > 5) THEN 'bad_rating'
      WHEN coalesce(trim(email), '') = '' THEN 'no_email'
      WHEN NOT coalesce(lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending'), false) THEN 'bad_status'
    END AS reason
  FROM optin_members)
WHERE reason IS NOT NULL
