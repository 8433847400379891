-- Share of each list's monthly opt-in cohort still subscribed after each further month.
WITH valid AS (
  SELECT member_id, list_id, lower(trim(email)) AS email, member_rating, optin_time, confirm_time,
         last_changed, unsub_time, lower(trim(status)) AS status, cc, notes
  FROM optin_members
  WHERE optin_time IS NOT NULL
    AND (member_rating IS NULL OR member_rating BETWEEN 1 AND 5)
    AND coalesce(trim(email), '') <> ''
    AND coalesce(lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending'), false)),
current AS (
  SELECT list_id, status, optin_time, unsub_time FROM valid
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY last_changed DESC NULLS LAST, confirm_time DESC NULLS LAST,
    status DESC NULLS LAST, member_rating DESC NULLS LAST, unsub_time DESC NULLS LAST, optin_time DESC NULLS LAST,
    list_id DESC NULLS LAST) = 1),
part AS (
  SELECT *, date_trunc('month', optin_time)::DATE AS cohort FROM current
  WHERE status = 'subscribed' OR (status = 'unsubscribed' AND unsub_time IS NOT NULL)),
months AS (SELECT unnest(range(0, 1200)) AS months),
last AS (SELECT date_trunc('month', max(last_changed)) - INTERVAL 1 MONTH AS last FROM valid)
SELECT list_id, cohort, months::INTEGER AS months, count(*)::BIGINT AS members,
       count_if(status = 'subscribed' OR unsub_time >= cohort + to_months((months + 1)::INTEGER))::BIGINT AS retained,
       count_if(status = 'subscribed' OR unsub_time >= cohort + to_months((months + 1)::INTEGER)) / count(*) AS retention
FROM part, months, last WHERE cohort + to_months(months::INTEGER) <= last
GROUP BY ALL
