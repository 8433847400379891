-- Successive states of every member with the days each was valid.
WITH valid AS (
  SELECT member_id, list_id, lower(trim(email)) AS email, member_rating, optin_time, confirm_time,
         last_changed, unsub_time, lower(trim(status)) AS status, cc, notes
  FROM optin_members
  WHERE optin_time IS NOT NULL
    AND (member_rating IS NULL OR member_rating BETWEEN 1 AND 5)
    AND coalesce(trim(email), '') <> ''
    AND coalesce(lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending'), false)),
days AS (
  SELECT member_id, last_changed, list_id, status, member_rating FROM valid
  QUALIFY row_number() OVER (PARTITION BY member_id, last_changed ORDER BY confirm_time DESC NULLS LAST, status DESC NULLS LAST,
    member_rating DESC NULLS LAST, list_id DESC NULLS LAST) = 1),
marked AS (
  SELECT *, row_number() OVER w AS nth, lag(list_id) OVER w AS l, lag(status) OVER w AS s, lag(member_rating) OVER w AS r
  FROM days WINDOW w AS (PARTITION BY member_id ORDER BY last_changed)),
starts AS (
  SELECT * FROM marked
  WHERE nth = 1 OR list_id IS DISTINCT FROM l OR status IS DISTINCT FROM s OR member_rating IS DISTINCT FROM r)
SELECT member_id, list_id, status, member_rating, last_changed AS valid_from,
       (lead(last_changed) OVER (PARTITION BY member_id ORDER BY last_changed) - INTERVAL 1 DAY)::DATE AS valid_to
FROM starts
