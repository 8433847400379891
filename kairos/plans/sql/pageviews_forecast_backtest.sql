-- Errors of the page-view forecast made at the start of every month, over that month and the next.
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
days AS (SELECT property_id, dateHour AS day, dayofweek(dateHour) AS w, epoch(dateHour)::DOUBLE AS t, pageViews::DOUBLE AS y
         FROM daily WHERE pageViews IS NOT NULL),
origins AS (SELECT DISTINCT property_id, date_trunc('month', day) - to_months(k) AS origin FROM days, (VALUES (0), (1)) ahead(k)),
train AS (SELECT o.origin, d.* FROM days d JOIN origins o ON d.property_id = o.property_id AND d.day < o.origin),
fit AS (SELECT property_id, origin, w, count(*) AS n, avg(t) AS mt, avg(y) AS my, regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy,
               max_by(y, day) AS latest FROM train GROUP BY ALL),
slopes AS (SELECT property_id, origin, sum(n) AS n_train, CASE WHEN sum(sxx) > 0 THEN sum(sxy) / sum(sxx) END AS slope
           FROM fit GROUP BY ALL),
tests AS (
  SELECT s.property_id, s.origin, s.n_train, d.y, f.my + s.slope * (d.t - f.mt) AS p, f.latest
  FROM slopes s JOIN days d ON d.property_id = s.property_id AND d.day >= s.origin AND d.day < s.origin + INTERVAL 2 MONTH
  LEFT JOIN fit f ON f.property_id = s.property_id AND f.origin = s.origin AND f.w = d.w)
SELECT property_id, origin::DATE AS origin, n_train::BIGINT AS n_train, count(*)::BIGINT AS n_test, avg(abs(y - p)) AS mae,
       sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - latest)) FILTER (p IS NOT NULL) AS naive_mae
FROM tests GROUP BY ALL
