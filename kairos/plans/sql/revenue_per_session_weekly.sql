-- Weekly revenue per session per site.
WITH kept AS (
  SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1),
parsed AS (
  SELECT property_id, pageViews, organicSearches, sessions, extracted_at,
    CASE WHEN regexp_full_match(trim(dateHour), '[0-9]{10}') THEN try_strptime(trim(dateHour), '%Y%m%d%H')
         WHEN regexp_full_match(trim(dateHour), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dateHour), '%Y-%m-%d-%H')
    END AS hour
  FROM web_hours),
hours AS (
  SELECT property_id, hour, pageViews, organicSearches, sessions FROM parsed WHERE hour IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id, hour ORDER BY extracted_at DESC NULLS LAST,
    pageViews DESC NULLS LAST, sessions DESC NULLS LAST, organicSearches DESC NULLS LAST) = 1),
r AS (SELECT property_id, (purchased_at - CAST(dayofweek(purchased_at) AS INTEGER))::DATE AS week, sum(revenue) AS revenue
      FROM kept GROUP BY ALL),
t AS (SELECT property_id, (hour::DATE - CAST(dayofweek(hour) AS INTEGER))::DATE AS week, sum(pageViews)::BIGINT AS pageViews,
             sum(organicSearches)::BIGINT AS organicSearches, sum(sessions)::BIGINT AS sessions FROM hours GROUP BY ALL)
SELECT property_id, week, revenue, sessions, CASE WHEN sessions <> 0 THEN revenue / sessions END AS revenue_per_session FROM (SELECT coalesce(r.property_id, t.property_id) AS property_id, coalesce(r.week, t.week) AS week, r.revenue,
       t.pageViews, t.organicSearches, t.sessions
FROM r FULL JOIN t ON r.property_id = t.property_id AND r.week = t.week
) j
