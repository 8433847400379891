-- Currently unsubscribed members per list and month of their unsubscribe day.
WITH rows AS (SELECT *, lower(trim(status)) AS st FROM optin_members),
current AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_changed DESC NULLS LAST, st DESC NULLS LAST,
    member_rating DESC NULLS LAST, list_id DESC NULLS LAST, unsub_time DESC NULLS LAST) = 1)
SELECT list_id, date_trunc('month', unsub_time)::DATE AS month, count(*)::BIGINT AS unsubscribes
FROM current WHERE st = 'unsubscribed' AND unsub_time IS NOT NULL GROUP BY ALL
