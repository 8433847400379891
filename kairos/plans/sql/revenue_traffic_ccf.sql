-- Cross-correlation of daily spread revenue with daily sessions per site, by lag.
WITH kept AS (
  SELECT property_id, purchased_at, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, loaded_at
  FROM weekly_revenue
  QUALIFY row_number() OVER (PARTITION BY property_id, purchased_at ORDER BY loaded_at DESC NULLS LAST,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST) = 1),
weekly AS (SELECT property_id, (purchased_at - CAST(dayofweek(purchased_at) AS INTEGER))::DATE AS wk, sum(revenue) AS revenue
           FROM kept GROUP BY ALL),
b AS (SELECT property_id, date_trunc('month', min(purchased_at))::DATE AS lo, max(purchased_at) AS hi FROM kept GROUP BY ALL),
days AS (SELECT property_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS purchased_at FROM b),
spread AS (
  SELECT d.property_id, d.purchased_at, coalesce(w.revenue, 0.0) / 7.0 AS revenue
  FROM days d LEFT JOIN weekly w ON w.property_id = d.property_id
    AND w.wk = (d.purchased_at - CAST(dayofweek(d.purchased_at) AS INTEGER))::DATE),
parsed AS (
  SELECT property_id, pageViews, organicSearches, sessions, extracted_at,
    CASE WHEN regexp_full_match(trim(dateHour), '[0-9]{10}') THEN try_strptime(trim(dateHour), '%Y%m%d%H')
         WHEN regexp_full_match(trim(dateHour), '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(dateHour), '%Y-%m-%d-%H')
    END AS hour
  FROM web_hours),
kept_hours AS (
  SELECT property_id, hour, pageViews, organicSearches, sessions, extracted_at FROM parsed WHERE hour IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id, hour ORDER BY extracted_at DESC NULLS LAST,
    pageViews DESC NULLS LAST, sessions DESC NULLS LAST, organicSearches DESC NULLS LAST) = 1),
daily AS (
  SELECT property_id, date_trunc('day', hour) AS dateHour, sum(pageViews)::BIGINT AS pageViews,
         sum(organicSearches)::BIGINT AS organicSearches, sum(sessions)::BIGINT AS sessions
  FROM kept_hours GROUP BY ALL),
both_ AS (SELECT r.property_id, r.purchased_at, r.revenue, d.sessions::DOUBLE AS sessions
          FROM spread r JOIN daily d ON d.property_id = r.property_id AND d.dateHour = CAST(r.purchased_at AS TIMESTAMP)
          WHERE d.sessions IS NOT NULL),
s AS (
  SELECT property_id, row_number() OVER w - 1 AS pos, count(*) OVER p AS n,
    revenue - avg(revenue) OVER p AS x, sessions - avg(sessions) OVER p AS y
  FROM both_ WINDOW w AS (PARTITION BY property_id ORDER BY purchased_at), p AS (PARTITION BY property_id)),
den AS (SELECT property_id, any_value(n) AS n, sum(x * x) AS sxx, sum(y * y) AS syy FROM s GROUP BY ALL),
lags AS (SELECT property_id, unnest(generate_series(0, least(60, n - 1))) AS lag FROM den),
num AS (
  SELECT l.property_id, l.lag, sum(a.x * b.y) AS sxy
  FROM lags l JOIN s a ON a.property_id = l.property_id JOIN s b ON b.property_id = a.property_id AND b.pos = a.pos - l.lag
  GROUP BY ALL)
SELECT n.property_id, n.lag::INTEGER AS lag, CASE WHEN d.sxx * d.syy > 0 THEN n.sxy / sqrt(d.sxx * d.syy) END AS ccf
FROM num n JOIN den d USING (property_id)
