-- Addresses of each brand that may be mailed, with the list joined last and the number of lists that allow it.
WITH valid AS (
  SELECT *, lower(trim(email)) AS address, lower(trim(status)) AS st FROM optin_members
  WHERE optin_time IS NOT NULL AND (member_rating IS NULL OR member_rating BETWEEN 1 AND 5)
    AND coalesce(trim(email), '') <> ''
    AND coalesce(lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending'), false)),
current AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_changed DESC NULLS LAST, confirm_time DESC NULLS LAST,
    st DESC NULLS LAST, member_rating DESC NULLS LAST, unsub_time DESC NULLS LAST, optin_time DESC NULLS LAST,
    list_id DESC NULLS LAST, address DESC NULLS LAST) = 1),
on_list AS (
  SELECT a.brand, c.address AS email, c.list_id, max(c.optin_time) AS joined
  FROM current c JOIN audiences a USING (list_id) GROUP BY ALL
  HAVING bool_or(c.st = 'subscribed' AND (NOT a.double_optin OR c.confirm_time IS NOT NULL))
     AND NOT bool_or(c.st IN ('unsubscribed', 'cleaned')))
SELECT brand, email, list_id, count(*) OVER (PARTITION BY brand, email)::BIGINT AS lists FROM on_list
QUALIFY row_number() OVER (PARTITION BY brand, email ORDER BY joined DESC, list_id) = 1
