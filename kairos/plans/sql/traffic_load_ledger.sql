-- What each month's extracts did to the hourly table, told from every hour's winners in load order.
WITH parsed AS (
  SELECT property_id, pageViews, organicSearches, sessions, extracted_at,
    CASE WHEN regexp_full_match(trim(dateHour), '[0-9]{10}') THEN try_strptime(trim(dateHour), '%Y%m%d%H')
         WHEN regexp_full_match(trim(dateHour), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dateHour), '%Y-%m-%d-%H')
    END AS hour
  FROM web_hours),
loads AS (SELECT *, date_trunc('month', extracted_at)::DATE AS load_month FROM parsed),
winners AS (
  SELECT * FROM loads WHERE hour IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY load_month, property_id, hour ORDER BY extracted_at DESC NULLS LAST,
    pageViews DESC NULLS LAST, sessions DESC NULLS LAST, organicSearches DESC NULLS LAST) = 1),
compared AS (
  SELECT load_month, row_number() OVER w = 1 AS inserted,
         pageViews IS NOT DISTINCT FROM lag(pageViews) OVER w AND sessions IS NOT DISTINCT FROM lag(sessions) OVER w
           AND organicSearches IS NOT DISTINCT FROM lag(organicSearches) OVER w AS same
  FROM winners WINDOW w AS (PARTITION BY property_id, hour ORDER BY load_month)),
changes AS (SELECT load_month, count(*) AS winners, count_if(inserted) AS inserted, count_if(NOT inserted AND NOT same) AS revised,
                   count_if(NOT inserted AND same) AS unchanged FROM compared GROUP BY ALL)
SELECT load_month, count(*)::BIGINT AS rows_read, count_if(hour IS NULL)::BIGINT AS rejected,
       (count(*) - count_if(hour IS NULL) - coalesce(max(winners), 0))::BIGINT AS repeated, coalesce(max(inserted), 0)::BIGINT AS inserted,
       coalesce(max(revised), 0)::BIGINT AS revised, coalesce(max(unchanged), 0)::BIGINT AS unchanged
FROM loads LEFT JOIN changes USING (load_month) GROUP BY load_month
