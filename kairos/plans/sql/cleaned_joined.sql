-- Joined opt-in and traffic rows with no missing measure.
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
counts AS (
  SELECT list_id, optin_time, count(DISTINCT member_id)::BIGINT AS optins
  FROM optin_members WHERE optin_time IS NOT NULL GROUP BY ALL),
lbounds AS (SELECT list_id, max(optin_time) AS hi FROM counts GROUP BY ALL),
lspine AS (SELECT list_id, unnest(generate_series(DATE '2022-01-01', hi, INTERVAL 1 DAY))::DATE AS optin_time FROM lbounds),
padded AS (
  SELECT coalesce(s.list_id, c.list_id) AS list_id, coalesce(s.optin_time, c.optin_time) AS optin_time,
         coalesce(c.optins, 0)::BIGINT AS optins
  FROM lspine s FULL JOIN counts c USING (list_id, optin_time)),
joined AS (
  SELECT p.property_id, s.optin_time, s.optins, d.pageViews, d.organicSearches, d.sessions
  FROM properties p JOIN padded s ON p.list_id = s.list_id
  LEFT JOIN daily d ON d.property_id = p.property_id AND d.dateHour = CAST(s.optin_time AS TIMESTAMP)),
cleaned AS (
  SELECT property_id, optin_time, ln(1 + optins) AS optins, ln(1 + pageViews) AS pageViews,
         ln(1 + organicSearches) AS organicSearches, ln(1 + sessions) AS sessions
  FROM joined WHERE optins IS NOT NULL AND pageViews IS NOT NULL AND organicSearches IS NOT NULL AND sessions IS NOT NULL)
SELECT * FROM joined WHERE optins IS NOT NULL AND pageViews IS NOT NULL AND organicSearches IS NOT NULL AND sessions IS NOT NULL
