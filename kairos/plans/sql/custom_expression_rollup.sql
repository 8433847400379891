-- Confirmed share by list and month, visits by site and month, and each week's share of its month's revenue.
WITH parsed AS (
  SELECT property_id, pageViews, organicSearches, sessions, extracted_at,
    CASE WHEN regexp_full_match(trim(dateHour), '[0-9]{10}') THEN try_strptime(trim(dateHour), '%Y%m%d%H')
         WHEN regexp_full_match(trim(dateHour), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dateHour), '%Y-%m-%d-%H')
    END AS hour
  FROM web_hours),
kept AS (
  SELECT property_id, hour, pageViews, organicSearches, sessions, extracted_at FROM parsed WHERE hour IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id, hour ORDER BY extracted_at DESC NULLS LAST,
    pageViews DESC NULLS LAST, sessions DESC NULLS LAST, organicSearches DESC NULLS LAST) = 1),
members AS (
WITH valid AS (
  SELECT member_id, list_id, lower(trim(email)) AS email, member_rating, optin_time, confirm_time,
         last_changed, unsub_time, lower(trim(status)) AS status, cc, notes
  FROM optin_members
  WHERE optin_time IS NOT NULL
    AND (member_rating IS NULL OR member_rating BETWEEN 1 AND 5)
    AND coalesce(trim(email), '') <> ''
    AND coalesce(lower(trim(status)) IN ('subscribed', 'unsubscribed', 'cleaned', 'pending'), false))
SELECT DISTINCT * FROM valid),
weeks AS (
SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1),
visits AS (
  SELECT property_id, date_trunc('month', hour)::DATE AS date, sum(pageViews)::DOUBLE / nullif(sum(sessions), 0)::DOUBLE AS pages_per_session,
         max(pageViews)::DOUBLE AS busiest_hour FROM kept GROUP BY ALL)
SELECT 'list' AS entity, list_id AS id, date_trunc('month', optin_time)::DATE AS date, 'confirmed_share' AS name,
       avg((confirm_time IS NOT NULL)::INTEGER) AS value FROM members GROUP BY ALL
UNION ALL SELECT 'site', property_id, date, 'pages_per_session', pages_per_session FROM visits
UNION ALL SELECT 'site', property_id, date, 'busiest_hour', busiest_hour FROM visits
UNION ALL SELECT 'site', property_id, purchased_at, 'revenue_share',
       revenue / nullif(sum(revenue) OVER (PARTITION BY property_id, date_trunc('month', purchased_at)), 0) FROM weeks
