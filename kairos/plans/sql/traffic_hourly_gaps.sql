-- Per site and day: expected hours over the site's span and hours present.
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
days AS (SELECT property_id, lo, hi, unnest(generate_series(lo::DATE, hi::DATE, INTERVAL 1 DAY))::DATE AS day FROM b),
present AS (SELECT property_id, hour::DATE AS day, count(*) AS n FROM kept GROUP BY ALL)
SELECT d.property_id, d.day,
  (CASE WHEN d.day = d.hi::DATE THEN hour(d.hi) ELSE 23 END - CASE WHEN d.day = d.lo::DATE THEN hour(d.lo) ELSE 0 END + 1)::INTEGER AS hours_expected,
  coalesce(p.n, 0)::INTEGER AS hours_present
FROM days d LEFT JOIN present p USING (property_id, day)
