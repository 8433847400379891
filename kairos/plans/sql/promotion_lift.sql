-- Promotion days of each site with the opt-ins and revenue that followed, and what was usual before.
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
daily AS (
  SELECT property_id, date_trunc('day', hour) AS dateHour, sum(pageViews)::BIGINT AS pageViews,
         sum(organicSearches)::BIGINT AS organicSearches, sum(sessions)::BIGINT AS sessions
  FROM kept GROUP BY ALL),
days AS (SELECT *, dateHour::DATE AS day FROM daily),
usual AS (
  SELECT d.property_id, d.day, d.pageViews, d.organicSearches,
    CASE WHEN count(b.pageViews) >= 14 THEN median(b.pageViews::DOUBLE) END AS mp,
    CASE WHEN count(b.organicSearches) >= 14 THEN median(b.organicSearches::DOUBLE) END AS mo
  FROM days d JOIN days b ON b.property_id = d.property_id AND b.day BETWEEN d.day - 28 AND d.day - 1 GROUP BY ALL),
promo AS (
  SELECT u.property_id, u.day, u.pageViews, u.mp, p.list_id, u.day - dayofweek(u.day)::INTEGER AS week
  FROM usual u LEFT JOIN properties p USING (property_id)
  WHERE u.pageViews > 0 AND u.pageViews >= 2 * u.mp AND u.organicSearches <= 2 * u.mo),
optins AS (SELECT DISTINCT list_id, member_id, optin_time FROM optin_members WHERE optin_time IS NOT NULL),
counts AS (SELECT list_id, optin_time, count(*) AS n FROM optins GROUP BY ALL),
weeks AS (
  SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1),
weekly AS (SELECT property_id, (purchased_at - dayofweek(purchased_at)::INTEGER)::DATE AS week, sum(revenue) AS revenue FROM weeks GROUP BY ALL),
b AS (SELECT property_id, min(week) AS lo, max(week) AS hi FROM weekly GROUP BY ALL),
spine AS (SELECT property_id, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week FROM b),
padded AS (SELECT s.*, CASE WHEN w.property_id IS NULL THEN 0.0 ELSE w.revenue END AS revenue FROM spine s LEFT JOIN weekly w USING (property_id, week))
SELECT p.property_id, p.day, p.pageViews, p.mp AS usual_pageViews,
  CASE WHEN p.list_id IS NOT NULL AND p.day + 6 <= (SELECT max(optin_time) FROM optins) THEN coalesce(
    (SELECT sum(n) FROM counts c WHERE c.list_id = p.list_id AND c.optin_time BETWEEN p.day AND p.day + 6), 0) END::BIGINT AS optins,
  CASE WHEN p.list_id IS NOT NULL THEN coalesce(
    (SELECT sum(n) FROM counts c WHERE c.list_id = p.list_id AND c.optin_time BETWEEN p.day - 28 AND p.day - 1), 0) / 4 END::DOUBLE AS usual_optins,
  (SELECT max(revenue) FROM padded r WHERE r.property_id = p.property_id AND r.week = p.week) AS revenue,
  (SELECT avg(revenue) FROM padded r WHERE r.property_id = p.property_id AND r.week BETWEEN p.week - 28 AND p.week - 7) AS usual_revenue
FROM promo p
