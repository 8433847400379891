-- Daily traffic with each measure capped at its month's median plus three robust deviations.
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
long AS (
  SELECT property_id, dateHour, date_trunc('month', dateHour) AS month, m.name AS name,
         CASE m.name WHEN 'p' THEN pageViews WHEN 'o' THEN organicSearches ELSE sessions END::DOUBLE AS x
  FROM daily, (VALUES ('p'), ('o'), ('s')) m(name)),
middle AS (SELECT *, median(x) OVER (PARTITION BY property_id, month, name) AS m FROM long),
spread AS (SELECT *, median(abs(x - m)) OVER (PARTITION BY property_id, month, name) AS s FROM middle),
capped AS (SELECT property_id, dateHour, name, CASE WHEN s > 0 AND x > m + 3 * 1.4826 * s THEN m + 3 * 1.4826 * s ELSE x END AS y,
                  coalesce(s > 0 AND x > m + 3 * 1.4826 * s, false) AS lowered FROM spread)
SELECT property_id, dateHour, max(y) FILTER (name = 'p') AS pageViews, max(y) FILTER (name = 'o') AS organicSearches,
       max(y) FILTER (name = 's') AS sessions, count_if(lowered)::INTEGER AS n_capped
FROM capped GROUP BY ALL
