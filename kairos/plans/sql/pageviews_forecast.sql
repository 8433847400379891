-- Daily page views per site with a two-month trend-plus-weekday forecast.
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
rows AS (SELECT property_id, dayofweek(dateHour) + 1 AS weekday, epoch(dateHour)::DOUBLE AS t, pageViews::DOUBLE AS y
         FROM daily WHERE pageViews IS NOT NULL),
w AS (SELECT property_id, weekday, avg(t) AS mean_t, avg(y) AS mean_y, regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy FROM rows GROUP BY ALL),
m AS (SELECT *, CASE WHEN sum(sxx) OVER (PARTITION BY property_id) <> 0
       THEN sum(sxy) OVER (PARTITION BY property_id) / sum(sxx) OVER (PARTITION BY property_id) END AS slope FROM w),
last AS (SELECT property_id, max(dateHour) AS last FROM daily GROUP BY ALL),
future AS (SELECT property_id, unnest(generate_series(last + INTERVAL 1 DAY, last + INTERVAL 2 MONTH, INTERVAL 1 DAY)) AS dateHour FROM last)
SELECT property_id, dateHour, pageViews::DOUBLE AS pageViews, 'actual' AS type FROM daily
UNION ALL
SELECT f.property_id, f.dateHour, m.mean_y + m.slope * (epoch(f.dateHour) - m.mean_t) AS pageViews, 'prediction' AS type
FROM future f LEFT JOIN m ON m.property_id = f.property_id AND m.weekday = dayofweek(f.dateHour) + 1
