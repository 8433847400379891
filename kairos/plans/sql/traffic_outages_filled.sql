-- Daily traffic with missing values estimated by the median of the same hour up to four weeks before and after.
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
b AS (SELECT property_id, min(hour) AS lo, max(hour) AS hi FROM kept GROUP BY ALL),
spine AS (SELECT property_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b),
long AS (UNPIVOT (SELECT property_id, hour, pageViews, organicSearches, sessions FROM kept) ON pageViews, organicSearches, sessions INTO NAME measure VALUE x),
points AS (SELECT s.*, m.measure FROM spine s, (VALUES ('pageViews'), ('organicSearches'), ('sessions')) m(measure)),
gaps AS (SELECT p.* FROM points p ANTI JOIN long l USING (property_id, hour, measure)),
estimates AS (
  SELECT g.property_id, g.hour, g.measure, median(l.x::DOUBLE) AS x
  FROM (SELECT *, unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS k FROM gaps) g
  JOIN long l ON l.property_id = g.property_id AND l.measure = g.measure AND l.hour = g.hour + to_days(k::INTEGER) GROUP BY ALL),
filled AS (SELECT *, false AS guess FROM long UNION ALL SELECT property_id, hour, measure, x, true FROM estimates),
sums AS (
  SELECT property_id, date_trunc('day', hour) AS dateHour, sum(x) FILTER (measure = 'pageViews') AS pageViews,
    sum(x) FILTER (measure = 'organicSearches') AS organicSearches, sum(x) FILTER (measure = 'sessions') AS sessions,
    sum(x) FILTER (measure = 'pageViews' AND guess) AS guessed
  FROM (SELECT property_id, hour, measure, x::DOUBLE AS x, guess FROM filled) GROUP BY ALL),
days AS (
  SELECT s.property_id, date_trunc('day', s.hour) AS dateHour, count(*) FILTER (k.property_id IS NULL)::INTEGER AS hours_missing
  FROM spine s LEFT JOIN kept k USING (property_id, hour) GROUP BY ALL)
SELECT property_id, dateHour, pageViews, organicSearches, sessions, hours_missing, coalesce(guessed, 0.0)::DOUBLE AS pageViews_estimated
FROM days LEFT JOIN sums USING (property_id, dateHour)
