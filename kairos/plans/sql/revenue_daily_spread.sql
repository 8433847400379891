-- Weekly revenue spread evenly over the days of each week, per site.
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
    AND w.wk = (d.purchased_at - CAST(dayofweek(d.purchased_at) AS INTEGER))::DATE)
SELECT * FROM spread
