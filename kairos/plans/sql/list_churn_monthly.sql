-- New opt-ins, unsubscribes and net change per list and month, from the current members.
WITH valid AS (
  SELECT member_id, list_id, optin_time, confirm_time, last_changed, unsub_time, member_rating, lower(trim(status)) AS status
  FROM optin_members
  WHERE optin_time IS NOT NULL
    AND (member_rating IS NULL OR member_rating BETWEEN 1 AND 5)
    AND coalesce(trim(email), '') <> ''
    AND coalesce(lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending'), false)),
current AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_changed DESC NULLS LAST, confirm_time DESC NULLS LAST,
    status DESC NULLS LAST, member_rating DESC NULLS LAST, list_id DESC NULLS LAST, optin_time DESC NULLS LAST,
    unsub_time DESC NULLS LAST) = 1),
events AS (
  SELECT list_id, date_trunc('month', optin_time)::DATE AS month, 1 AS new, 0 AS gone FROM current
  UNION ALL
  SELECT list_id, date_trunc('month', unsub_time)::DATE, 0, 1 FROM current WHERE status = 'unsubscribed' AND unsub_time IS NOT NULL)
SELECT list_id, month, sum(new)::BIGINT AS new_optins, sum(gone)::BIGINT AS unsubscribes, (sum(new) - sum(gone))::BIGINT AS net_change
FROM events GROUP BY ALL
