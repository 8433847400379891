-- Daily traffic tagged with observed NYSE holidays.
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
years AS (SELECT unnest(generate_series(min(year(dateHour)), max(year(dateHour)))) AS y FROM daily),
e AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years),
e2 AS (SELECT *, b // 4 AS d, b % 4 AS ee, (b + 8) // 25 AS f FROM e),
e3 AS (SELECT *, (b - f + 1) // 3 AS g, c // 4 AS i, c % 4 AS k FROM e2),
e4 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h FROM e3),
e5 AS (SELECT *, (32 + 2 * ee + 2 * i - h - k) % 7 AS l FROM e4),
e6 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e5),
easter AS (SELECT y, make_date(y, ((h + l - 7 * m + 114) // 31)::INT, (((h + l - 7 * m + 114) % 31) + 1)::INT) AS easter FROM e6),
raw AS (
  SELECT y, 'New Year''s Day' AS name, make_date(y, 1, 1) AS d, 'ny' AS rule FROM years
  UNION ALL SELECT y, 'Martin Luther King Jr. Day', make_date(y, 1, 1) + ((8 - dayofweek(make_date(y, 1, 1))) % 7)::INT + 14, 'none' FROM years WHERE y >= 1998
  UNION ALL SELECT y, 'Washington''s Birthday', make_date(y, 2, 1) + ((8 - dayofweek(make_date(y, 2, 1))) % 7)::INT + 14, 'none' FROM years
  UNION ALL SELECT y, 'Good Friday', easter - 2, 'none' FROM easter
  UNION ALL SELECT y, 'Memorial Day', make_date(y, 5, 31) - ((dayofweek(make_date(y, 5, 31)) + 6) % 7)::INT, 'none' FROM years
  UNION ALL SELECT y, 'Juneteenth', make_date(y, 6, 19), 'fixed' FROM years WHERE y >= 2022
  UNION ALL SELECT y, 'Independence Day', make_date(y, 7, 4), 'fixed' FROM years
  UNION ALL SELECT y, 'Labor Day', make_date(y, 9, 1) + ((8 - dayofweek(make_date(y, 9, 1))) % 7)::INT, 'none' FROM years
  UNION ALL SELECT y, 'Thanksgiving Day', make_date(y, 11, 1) + ((11 - dayofweek(make_date(y, 11, 1))) % 7)::INT + 21, 'none' FROM years
  UNION ALL SELECT y, 'Christmas Day', make_date(y, 12, 25), 'fixed' FROM years),
cal AS (
  SELECT CASE WHEN rule = 'none' THEN d WHEN dayofweek(d) = 0 THEN d + 1 WHEN dayofweek(d) = 6 THEN d - 1 ELSE d END AS date, name
  FROM raw WHERE NOT (rule = 'ny' AND dayofweek(d) = 6))
SELECT d.*, CASE WHEN c.name IS NULL THEN 0 ELSE 1 END AS is_holiday, c.name AS holiday_name
FROM daily d LEFT JOIN cal c ON c.date = d.dateHour::DATE
